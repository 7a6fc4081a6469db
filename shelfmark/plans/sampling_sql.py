"""DuckDB reference queries for the sampling jobs, using seed 42."""

from shelfmark.plans.inputs_sql import CLEAN, COMPLETE, build_query

BUILD_BALANCED_SAMPLE = """
SELECT categoria,
       (row_number() OVER (PARTITION BY categoria ORDER BY md5('42:' || row_id)))::INT AS draw,
       row_id, title, summary, documents
FROM articles WHERE categoria <> '' QUALIFY draw <= 40
"""

SAMPLE_BALANCE_REPORT = build_query(
    "available AS (SELECT categoria, count(*) AS raw_rows FROM articles GROUP BY ALL)",
    f"""
    drawn AS (
        SELECT categoria, count(*) AS sampled_rows,
               count(DISTINCT (title, summary, documents)) FILTER ({COMPLETE}) AS clean_sampled_rows
        FROM ({BUILD_BALANCED_SAMPLE}) GROUP BY ALL)
    """,
    """
    SELECT categoria, (row_number() OVER (ORDER BY categoria))::INT AS name_order, raw_rows,
           sampled_rows, clean_sampled_rows
    FROM available JOIN drawn USING (categoria)
    """,
)

TRAIN_TEST_SPLIT = build_query(
    CLEAN,
    """
    SELECT row_id, categoria,
           if(('0x' || md5('42:' || row_id)[1:8])::BIGINT % 100 < 80, 'train', 'test') AS split
    FROM clean
    """,
)
