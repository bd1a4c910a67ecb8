"""Products that are bought together, and what to recommend from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.keys import assign_keys
from tillroll.session import materialize

MIN_SUPPORT = 0.001
# A basket's products are paired in chunks of about this many.
CHUNK_PRODUCTS = 256
# Products bought by the customers of one task, about.
TASK_ROWS = 1 << 17


def product_associations(staging: DataFrame, min_support: float = MIN_SUPPORT, chunk: int = CHUNK_PRODUCTS) -> DataFrame:
    """Ordered pairs of products found together in at least ``min_support`` of all baskets.

    A basket is the set of products of one invoice. A pair cannot be more frequent
    than its products, so rare products go before any pair is made. The products of a
    large basket meet the others chunk by chunk, in as many groups, and pairs are
    counted within each task before they move.
    """
    baskets = materialize(staging.select("invoice_no", "stock_code").distinct())
    total = baskets.select(F.count_distinct("invoice_no")).first()[0]
    support = lambda n: n / F.lit(float(max(total, 1)))
    frequent = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n")).where(support(F.col("n")) >= min_support)
    frequent = materialize(frequent)
    kept = baskets.join(frequent.select("stock_code"), "stock_code", "left_semi")
    chunks = kept.groupBy("invoice_no").agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("chunks"))
    dealt = materialize(kept.join(chunks, "invoice_no"))
    one = dealt.select("invoice_no", F.pmod(F.hash("stock_code"), F.col("chunks")).alias("chunk"), F.col("stock_code").alias("a"))
    other = dealt.select(
        "invoice_no", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk"), F.col("stock_code").alias("b")
    )
    pairs = one.join(other, ["invoice_no", "chunk"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))
    pairs = pairs.where(support(F.col("baskets")) >= min_support)
    both = pairs.select(F.explode(F.array(F.struct("a", "b", "baskets"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "baskets"))).alias("p"))
    counts = lambda name, n: frequent.select(F.col("stock_code").alias(name), F.col("n").alias(n))
    rules = both.select("p.*").join(counts("a", "n_a"), "a").join(counts("b", "n_b"), "b")
    n = F.col("baskets").cast("double")
    return rules.select(
        F.col("a").alias("antecedent"), F.col("b").alias("consequent"), "baskets", support(n).alias("support"),
        (n / F.col("n_a")).alias("confidence"),
        # Written so that both directions of a pair give the very same number.
        (n * total / (F.col("n_a").cast("double") * F.col("n_b").cast("double"))).alias("lift"),
    )


def recommendations(staging: DataFrame, rules: DataFrame, k: int = 10, task_rows: int = TASK_ROWS) -> DataFrame:
    """For each customer the ``k`` products not bought yet that rules lead to with the highest confidence.

    Equal scores go to the smaller stock code, and of the rules that lead to a product
    with equal confidence the one from the smallest code is named.

    Rules meet a customer's products where all of these are together, so what they lead
    to is reduced in place and never moves. For that every task gets all rules; the
    support they need bounds their number, however many baskets there are.
    """
    # Numbered from the strongest on: the smallest number among the rules to a product names the right one.
    rules = assign_keys(
        rules.select("antecedent", "consequent", "confidence"), [F.col("confidence").desc(), "antecedent", "consequent"], "rule"
    )
    # A product leads to itself with more than certainty, which marks what has been bought.
    itself = rules.select(F.col("consequent").alias("antecedent"), "consequent", F.lit(2.0).alias("confidence"), F.lit(0).alias("rule"))
    leads = rules.select("antecedent", "consequent", "confidence", "rule").union(itself.distinct())
    bought = materialize(staging.select("customer_id", F.col("stock_code").alias("antecedent")).distinct())
    together = bought.repartition(bought.count() // task_rows + 1, "customer_id")
    best = together.join(F.broadcast(leads), "antecedent").groupBy("customer_id", "consequent").agg(
        F.max("confidence").alias("score"), F.min("rule").alias("rule")
    )
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.col("score").desc(), "consequent"))
    first = best.where(F.col("score") <= 1).withColumn("rank", rank).where(F.col("rank") <= k)
    return first.join(rules.select("rule", F.col("antecedent").alias("because_of")), "rule").select(
        "customer_id", "rank", F.col("consequent").alias("stock_code"), "score", "because_of"
    )
