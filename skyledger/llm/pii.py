"""Detect and redact personally identifiable information (PII), entirely in Spark SQL and without a shuffle.

For each PII type, a regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their score. Types with weak patterns are reported only with supporting context.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    greatest,
    least,
    left,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    right,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from skyledger.llm.corpus import transform_texts, text_or_empty, with_struct_fields
from skyledger.llm.expressions import indices, let, running, total

MIN_SCORE = 0.5
SUPPORT, DOUBT = 0.3, 0.2

_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double,byte_start:int,byte_end:int>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one PII type.

    ``pattern`` is matched leftmost and without overlaps; a match that isn't ``valid`` is dropped, not shortened.
    ``supporting`` and ``doubting`` are lower-case context words that raise and lower the score, respectively.
    Texts that don't contain the substring ``needs`` are skipped.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    supporting: Sequence[str]
    doubting: Sequence[str] = ()
    needs: str = ""


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum: with every second digit from the right doubled, the digit sum is 0 modulo 10."""

    def get_luhn_term(i: Column) -> Column:
        value = substring(digits, -1 - i, lit(1)).cast("int") * (i % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    return total(indices(F.length(digits)), get_luhn_term) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Validate the IBAN checksum.

    With its first four characters moved to the end and A to Z mapped to 10 to 35, the number must be 1 modulo 97.
    """

    def update_remainder(remainder: Column, i: Column) -> Column:
        code = F.ascii(substring(account, (i + 4) % F.length(account) + 1, lit(1)))
        with_letter = remainder * 100 + code - ord("A") + 10
        with_digit = remainder * 10 + code - ord("0")
        return when(code >= ord("A"), with_letter).otherwise(with_digit) % 97

    return aggregate(indices(F.length(account)), lit(0), update_remainder) == 1


def _checksum_validator(
    min_length: int, max_length: int, checksum: Callable[[Column], Column] | None = None
) -> Callable[[Column], Column]:
    """Build a validator that checks the length and optional checksum of a match's upper-case letters and digits."""

    def validate(chars: Column) -> Column:
        return when(
            F.length(chars).between(min_length, max_length),
            checksum(chars) if checksum else True,
        ).otherwise(False)

    return lambda match: let(regexp_replace(match, "[^0-9A-Z]+", ""), validate)


def _is_ipv4_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: octet.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|0000$")


# Context words that indicate each PII type, or a likely false positive, in English, German, French and Spanish.
_EMAIL_WORDS = ("email", "mail", "contact", "kontakt", "courriel", "correo")
_CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "kreditkarte",
    "carte",
    "tarjeta",
)
_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "call",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
    "móvil",
)
_BANK_WORDS = (
    "iban",
    "account",
    "bank",
    "transfer",
    "konto",
    "compte",
    "banque",
    "cuenta",
    "banco",
)
_CATALOGUE_WORDS = (
    "order",
    "invoice",
    "serial",
    "isbn",
    "tracking",
    "bestellung",
    "commande",
    "pedido",
)

# Quantifiers are possessive and matches begin only at the start of a run, so matching takes linear time and
# does not grow the stack.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        valid=lambda match: lit(True),
        score=0.9,
        supporting=_EMAIL_WORDS,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        valid=_is_ipv4_address,
        score=0.75,
        supporting=("ip", "address", "host", "client", "login", "adresse", "dirección"),
        doubting=("version", "release", "section", "versión"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _checksum_validator(16, 19, passes_luhn),
        0.8,
        _CARD_WORDS,
        _CATALOGUE_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _checksum_validator(8, 15),
        0.75,
        _PHONE_WORDS,
        _CATALOGUE_WORDS,
        "+",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z]?[0-9][A-Z0-9]{0,2})?)\b",
        valid=_checksum_validator(15, 34, passes_mod97),
        score=0.85,
        supporting=_BANK_WORDS,
    ),
    Recognizer(
        "shortcard",
        r"[0-9](?:[ -]?[0-9])++",
        _checksum_validator(13, 15, passes_luhn),
        0.35,
        _CARD_WORDS,
        _CATALOGUE_WORDS,
    ),
    Recognizer(
        "localphone",
        r"[(0-9](?<![0-9+(./)-].)(?<![0-9)] .)[0-9]{1,4}+\)?(?:[ ./-][0-9]{2,8}+){1,4}+(?![0-9])",
        valid=_checksum_validator(9, 11),
        score=0.3,
        supporting=_PHONE_WORDS,
        doubting=_CATALOGUE_WORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        valid=_is_valid_ssn,
        score=0.35,
        supporting=("ssn", "social security", "taxpayer"),
        doubting=_CATALOGUE_WORDS,
        needs="-",
    ),
)


def with_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    least_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``pii_spans``: the spans of ``text`` that score at least ``least_score``, ordered by recognizer and start.

    A span has its ``kind`` and ``score``, ``start`` and ``end`` in code points, and ``byte_start`` and ``byte_end``
    in UTF-8; ends are exclusive. Spans of different types may overlap. At the default threshold, context never
    suppresses a valid email, ip, card, phone or iban. Null and empty texts have no spans, and every row is
    processed independently.
    """
    spans = let(
        text_or_empty(), lambda text: _detect_spans(text, recognizers, least_score)
    )
    return with_struct_fields(docs, struct(spans.alias("pii_spans")))


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    least_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace PII in ``text`` with placeholders such as ``[EMAIL]``. Overlapping spans share one placeholder.

    A modified text gets a second pass, because a card number right after an address only passes its checksum
    once the address is masked. No rows are dropped, and a null text stays null. The result has the columns of
    ``docs``, and ``n_chars``, if present, is updated to the length of the new text.
    """

    def run_masking_pass(state: Column, _: Column) -> Column:
        def apply_masks(spans: Column) -> Column:
            text = when(size(spans) > 0, _mask_spans(state["text"], spans)).otherwise(
                state["text"]
            )
            return struct(text.alias("text"), (size(spans) > 0).alias("changed"))

        return when(
            state["changed"],
            let(_detect_spans(state["text"], recognizers, least_score), apply_masks),
        ).otherwise(state)

    initial_state = struct(text_or_empty().alias("text"), lit(True).alias("changed"))
    masked_text = when(
        col("text").isNotNull(),
        aggregate(lit([1, 2]), initial_state, run_masking_pass)["text"],
    )
    return transform_texts(docs, lambda texts: texts.withColumn("text", masked_text))


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], least_score: float
) -> Column:
    spans = concat(*(_find_valid_spans(text, recognizer) for recognizer in recognizers))
    return F.filter(spans, lambda span: span["score"] >= least_score)


def _find_valid_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return the spans of the recognizer's valid matches.

    Spark SQL does not return match offsets, so they are computed as a running sum of match and gap lengths.
    """

    def locate_spans(matches: Column, valid_indices: Column, gaps: Column) -> Column:
        def build_span(i: Column, packed_start: Column) -> Column:
            start_chars = shiftright(packed_start, 32)
            start_bytes = packed_start.bitwiseAND(0xFFFFFFFF)
            return struct(
                lit(recognizer.kind),
                start_chars,
                start_chars + F.length(matches[i]),
                _score_context(recognizer, gaps[i], gaps[i + 1]),
                start_bytes,
                start_bytes + octet_length(matches[i]),
            )

        segment_lengths = transform(
            matches, lambda match, i: _packed_lengths(gaps[i]) + _packed_lengths(match)
        )
        return let(
            running(segment_lengths, lambda acc, length: acc + length),
            lambda offsets: transform(
                valid_indices,
                lambda i: let(
                    offsets[i] + _packed_lengths(gaps[i]),
                    lambda start: build_span(i, start),
                ),
            ),
        )

    def build_valid_spans(matches: Column) -> Column:
        def locate_if_nonempty(valid_indices: Column) -> Column:
            gaps = split(text, recognizer.pattern)
            return when(
                size(valid_indices) > 0,
                let(gaps, lambda bound: locate_spans(matches, valid_indices, bound)),
            )

        return let(
            F.filter(indices(size(matches)), lambda i: recognizer.valid(matches[i])),
            locate_if_nonempty,
        )

    spans = let(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_valid_spans
    ).cast(_SPANS_TYPE)
    return coalesce(
        when(text.contains(recognizer.needs), spans), array().cast(_SPANS_TYPE)
    )


def _packed_lengths(text: Column) -> Column:
    """Pack a text's length in code points (high 32 bits) and bytes (low 32 bits) into a long, so one sum adds both."""
    return shiftleft(F.length(text).cast("long"), 32) + octet_length(text)


def _score_context(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = lower(
        concat_ws(
            " ", right(before, lit(_CHARS_BEFORE)), left(after, lit(_CHARS_AFTER))
        )
    )
    score = lit(recognizer.score)
    for words, delta in (
        (recognizer.supporting, SUPPORT),
        (recognizer.doubting, -DOUBT),
    ):
        if words:
            score += when(
                context.rlike(rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"), delta
            ).otherwise(0.0)
    return F.round(least(score, lit(1.0)), 4)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace each run of overlapping spans with a placeholder. Slicing by byte offset avoids scanning ``text``."""

    def build_masked_text(text_bytes: Column, sorted_spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return substring(
                text_bytes, (start + 1).cast("int"), (end - start).cast("int")
            ).cast("string")

        def build_segment(span: Column, prev_end: Column) -> Column:
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        prev_ends = running(sorted_spans["end"], lambda acc, end: greatest(acc, end))
        masked_prefix = array_join(zip_with(sorted_spans, prev_ends, build_segment), "")
        return concat(
            masked_prefix,
            slice_text(array_max(sorted_spans["end"]), F.length(text_bytes)),
        )

    def to_byte_span(span: Column) -> Column:
        start, end = (
            span[f"byte_{edge}"].cast("long").alias(edge) for edge in ("start", "end")
        )
        return struct(start, end, span["kind"].alias("kind"))

    byte_spans = sort_array(transform(spans, to_byte_span))
    return let(
        text.cast("binary"),
        lambda text_bytes: let(
            byte_spans, lambda bound: build_masked_text(text_bytes, bound)
        ),
    )
