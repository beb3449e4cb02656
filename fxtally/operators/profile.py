"""Column-level data profiling."""

from pyspark.sql import DataFrame

from fxtally.operators.unions import union_labelled
from fxtally.schemas import quoted

_PROFILE_SQL = """
SELECT * EXCEPT (commonest), commonest.text AS commonest_value, -commonest.rarity AS commonest_count
FROM (
    SELECT coalesce(sum(frequency), 0) AS row_count,
        coalesce(sum(frequency) FILTER (WHERE text IS NULL), 0) AS null_count,
        coalesce(sum(frequency) FILTER (WHERE trim(text) = ''), 0) AS blank_count,
        count(text) AS distinct_count,
        max(length(text)) AS max_length,
        min(struct(-frequency AS rarity, text)) FILTER (WHERE text IS NOT NULL) AS commonest
    FROM (
        SELECT string(value) AS text, count(*) AS frequency
        FROM (SELECT IDENTIFIER(:column) AS value FROM {rows})
        GROUP BY value
    )
)"""


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, blank and exact distinct counts, max length and mode.

    Values are profiled as strings, and ties for the mode go to the lowest. Each column is grouped
    separately in its native type, so a columnar input is still read only once in total.
    """
    spark = df.sparkSession
    profiles = {
        name: spark.sql(_PROFILE_SQL, {"column": quoted(name)}, rows=df)
        for name in df.columns
    }
    return union_labelled(profiles, "column_name")
