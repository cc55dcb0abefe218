"""Customer analytics: RFM scoring and behavioural segments.

Rankings over all customers use the range-partitioned numbering of the window
operators, so no step gathers every customer into one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import AS_OF
from ..functions.dates import as_of_date
from ..operators import joins, windows
from ..session import materialize
from .gold import star_schema, star_sql


def rfm_measures(fact: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Recency (days since the latest order), frequency (orders) and monetary value per buying customer.

    Buying customers have at least one dated row; frequency and value count all their rows.
    """
    lines = joins.deal_by_key(fact.where(F.col("customer_key").isNotNull()), ["customer_key", "order_number"], fact.count())
    per = lines.groupBy("customer_key").agg(
        F.max("order_date").alias("_last"),
        F.count_distinct("order_number").alias("frequency"),
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("long").alias("monetary"),
    )
    return per.where(F.col("_last").isNotNull()).select(
        "customer_key", F.datediff(as_of_date(as_of), F.col("_last")).alias("recency_days"), "frequency", "monetary")


def quintile_score(df: DataFrame, name: str, order: list, n: F.Column) -> DataFrame:
    """Score 1..5 by position in ``order``: floor(5 * (i - 1) / n) + 1."""
    ranked = windows.assign_surrogate_keys(df, "_pos", order)
    score = (F.floor(F.lit(5) * (F.col("_pos") - 1) / n) + 1).cast("int")
    return ranked.withColumn(name, score).drop("_pos")


def customer_rfm_scores(spark: SparkSession, raw_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every buying customer scored 1 to 5 on recency, frequency and monetary value (5 is best)."""
    measures = materialize(rfm_measures(star_schema(spark, raw_dir, as_of).fact_sales, as_of))
    n = measures.agg(F.count(F.lit(1))).scalar()
    scored = quintile_score(measures, "r_score", [-F.col("recency_days"), "customer_key"], n)
    scored = quintile_score(scored, "f_score", ["frequency", "customer_key"], n)
    scored = quintile_score(scored, "m_score", ["monetary", "customer_key"], n)
    return scored.select("customer_key", F.col("recency_days").cast("int"), "frequency", "monetary",
                         "r_score", "f_score", "m_score")


def customer_segments_kmeans(spark: SparkSession, raw_dir: str, as_of: str = AS_OF, k: int = 4,
                             seed: int = 7, rounds: int = 40) -> DataFrame:
    """Segment buying customers by k-means on standardised recency, frequency and log spend.

    Lloyd iterations run until the centres move less than the tolerance: should ``rounds`` of
    them not be enough, they start again with twice as many. The
    segment number is ordered by mean spend, 1 being the highest-spending segment.
    The per-customer measures are materialised first, since every iteration reads them.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    measures = materialize(rfm_measures(star_schema(spark, raw_dir, as_of).fact_sales, as_of))
    feats = measures.withColumn("_log_monetary", F.log1p(F.greatest(F.col("monetary"), F.lit(0)).cast("double")))
    vec = VectorAssembler(inputCols=["recency_days", "frequency", "_log_monetary"], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(vec).transform(vec)
    while True:
        model = KMeans(k=k, seed=seed, maxIter=rounds, tol=1e-4, featuresCol="_features",
                       predictionCol="_cluster").fit(scaled)
        if model.summary.numIter < rounds:
            break
        rounds *= 2
    assigned = model.transform(scaled).select("customer_key", "recency_days", "frequency", "monetary", "_cluster")
    order = assigned.groupBy("_cluster").agg(F.avg("monetary").alias("_spend"))
    order = order.select("_cluster", F.row_number().over(
        Window.orderBy(F.desc("_spend"), "_cluster")).alias("segment"))
    return assigned.join(F.broadcast(order), "_cluster").select(
        "customer_key", "recency_days", "frequency", "monetary", F.col("segment").cast("int"))


CUSTOMER_RFM_SCORES_SQL = star_sql("""
SELECT customer_key, recency_days, frequency, monetary,
       CAST(floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_key) - 1) / count(*) OVER ()) + 1
            AS INTEGER) AS r_score,
       CAST(floor(5 * (row_number() OVER (ORDER BY frequency, customer_key) - 1) / count(*) OVER ()) + 1
            AS INTEGER) AS f_score,
       CAST(floor(5 * (row_number() OVER (ORDER BY monetary, customer_key) - 1) / count(*) OVER ()) + 1
            AS INTEGER) AS m_score
FROM (SELECT customer_key, CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency_days,
             count(DISTINCT order_number) AS frequency, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
      FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1 HAVING max(order_date) IS NOT NULL) m
""")
