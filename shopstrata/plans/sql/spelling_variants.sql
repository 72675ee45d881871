WITH spellings AS (
    SELECT 'category' AS column_name, category AS spelling, count(*) AS row_count FROM raw_transactions GROUP BY ALL
    UNION ALL
    SELECT 'country', country, count(*) FROM dim_customers GROUP BY ALL
)
SELECT *, first(spelling) OVER same_word AS usual_spelling, first(row_count) OVER same_word AS usual_row_count
FROM spellings
WINDOW same_word AS (
    PARTITION BY column_name, lower(nfc_normalize(trim(spelling, ' '))) ORDER BY row_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
