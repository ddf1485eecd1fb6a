"""Entry point for ``python -m skyledger.llm``, which exposes the corpus reports as subcommands."""

from skyledger.cli import main
from skyledger.llm import reports

if __name__ == "__main__":
    main(modules=[reports])
