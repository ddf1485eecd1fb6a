WITH flat AS ${flatten_documents}
SELECT * FROM ${folded_polls}
