WITH flat AS (
    SELECT * FROM ${flatten_documents} WHERE poll_id IN (SELECT poll_id FROM ${archived_polls})
)
SELECT * FROM ${folded_polls}
