"""One directory of merchants across all ledgers, whatever the spelling of their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import ledger


def merchant_key(description: Column) -> Column:
    """A description without what does not tell merchants apart: case, white space and store numbers.

    Store numbers are words at the end that consist of ``#`` and digits; a text of nothing else keeps them.
    """
    plain = F.trim(F.regexp_replace(F.lower(description), r"(?U)\s+", " "))
    return F.when(plain.rlike("^#[0-9]+( #[0-9]+)*$"), plain).otherwise(F.regexp_replace(plain, "( #[0-9]+)+$", ""))


def merchant_directory(txn: DataFrame) -> DataFrame:
    """One row per merchant: its usual spelling and category, how often and where it is used, and its total.

    Repeated rows of a txn_id count once.  The rows are grouped by merchant and spelling, category and ledger in one pass;
    per merchant only those small counts come together, so a merchant of many ledgers is no burden
    for one task.  Ties go to the smaller text.
    """
    one = txn.dropDuplicates(["txn_id"]).select(merchant_key(F.col("description")).alias("merchant"), "description", "category", "ledger_id", "amount")
    m, d, c, k = (F.col(x) for x in ("merchant", "description", "category", "ledger_id"))
    counts = one.groupingSets([[m, d], [m, c], [m, k]], m, d, c, k).agg(
        F.grouping("description").alias("_no_name"), F.grouping("category").alias("_no_category"),
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_total"))
    name, category = F.col("_no_name") == 0, F.col("_no_category") == 0
    commonest = lambda text, of: F.min(F.when(of, F.struct((-F.col("_n")).alias("n"), F.col(text).alias("text"))))["text"]
    return counts.groupBy("merchant").agg(
        commonest("description", name).alias("name"), F.count_if(name).alias("spellings"),
        F.sum(F.when(name, F.col("_n"))).alias("transactions"), F.count_if(~name & ~category).alias("ledgers"),
        F.sum(F.when(name, F.col("_total"))).cast("double").alias("total"), commonest("category", category).alias("usual_category"))


def run_merchant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return merchant_directory(ledger(spark, data_dir))


# The class holds the characters with the Unicode property White_Space.
MERCHANT_DIRECTORY_SQL = r"""
WITH t AS (SELECT DISTINCT ON (txn_id) txn_id, ledger_id, amount, description, coalesce(category, 'Other') AS category,
    trim(regexp_replace(lower(description), '[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS plain
    FROM ledger_txn),
k AS (SELECT *, CASE WHEN regexp_full_match(plain, '(#[0-9]+ ?)+') THEN plain ELSE regexp_replace(plain, '( #[0-9]+)+$', '') END AS merchant FROM t),
n AS (SELECT merchant, description, count(*) AS n FROM k GROUP BY 1, 2),
c AS (SELECT merchant, category, count(*) AS n FROM k GROUP BY 1, 2),
names AS (SELECT DISTINCT ON (merchant) merchant, description AS name FROM n ORDER BY merchant, n DESC, description),
cats AS (SELECT DISTINCT ON (merchant) merchant, category AS usual_category FROM c ORDER BY merchant, n DESC, category)
SELECT merchant, name, count(DISTINCT description) AS spellings, count(*) AS transactions, count(DISTINCT ledger_id) AS ledgers,
       sum(amount)::DOUBLE AS total, usual_category
FROM k JOIN names USING (merchant) JOIN cats USING (merchant) GROUP BY merchant, name, usual_category
"""
