"""Row identity and stored intermediate tables shared by the corpus operators.

Document ids can be null or repeated, so operators that decide about single
rows name a row by where it is stored: the Parquet file and the position in it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.session import new_work_dir

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r" \t\n\x0B\f\r"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    The table survives the loss of executors and is not computed again by
    the jobs that read it.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame) -> DataFrame:
    """(at, doc): each row packed into ``doc``, with its place ``at`` as a key.

    Only two top-level columns exist, so no column of ``docs`` can clash with
    those an operator adds; the columns nobody reads are still pruned from the
    scan.  Rows that do not come straight from Parquet files are stored first.
    """
    try:
        place = docs.metadataColumn("_metadata")
        return docs.select(
            F.struct(F.xxhash64(place["file_path"]).alias("file"), place["row_index"].alias("row")).alias("at"),
            F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"),
        )
    except AnalysisException:
        return keyed(stored(docs, "rows"))


def only(rows: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """The rows of ``keyed`` documents whose place is in ``keys``, as documents again."""
    return rows.join(keys.select("at"), "at", "left_semi").select(*[F.col(f"doc.`{c}`").alias(c) for c in columns])


def texts(rows: DataFrame) -> DataFrame:
    """(at, doc_id, text) of keyed documents; a null text counts as empty."""
    return rows.select("at", F.col("doc.doc_id").alias("doc_id"), F.coalesce("doc.text", F.lit("")).alias("text"))


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space."""
    return F.array_remove(F.split(text, f"[{SPACE}]+"), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body reads it."""
    return F.transform(F.array(value), body)[0]
