"""A mix of documents that meets target weights for their sources.

A document may belong to several sources.  Documents are summed by the set of
sources they belong to.  A minimum-cost flow sends the words of each set to the
quotas of its sources, where every further repetition of a set costs more than
the one before.  Sources that no set connects are routed apart from each other,
in parallel.  A seeded order then selects the documents of each set.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrec.llm.components import connected_components
from reelrec.llm.stored import stored

REPEATS = 2
SHARE = 1.5
WEIGHTS = (3, 1, 2)
SEED = 17


def with_targets(sources: DataFrame, total: float, repeats: int = REPEATS) -> DataFrame:
    """``target`` for rows with ``source_size`` and ``weight``: ``total`` split by weight.

    No source gets more than ``repeats`` times its size; the others share the excess.
    """
    most, level, full = F.col("source_size") * repeats, 0.0, -1
    while True:
        over = F.lit(level) * F.col("weight") > most
        r = sources.agg(F.count_if(over).alias("full"), F.sum(F.when(over, most)).alias("held"), F.sum(F.when(~over, F.col("weight"))).alias("open")).first()
        if r["full"] <= full or not r["open"]:
            return sources.withColumn("target", F.least(most.cast("double"), F.lit(level) * F.col("weight")))
        level, full = max(0.0, total - (r["held"] or 0)) / r["open"], r["full"]


def route(capacity: list[int], member_of: list[list[int]], quotas: list[int], repeats: int = REPEATS) -> list[int]:
    """Words to take from each set so that the quotas are met as far as possible, with fewest repetitions.

    The cost of a set's words grows with each repetition and nothing else costs,
    so cheapest-first augmentation fills all first uses, then all second ones.
    """
    taken, left = [0] * len(capacity), list(quotas)
    sent: list[dict[int, int]] = [{s: 0 for s in m} for m in member_of]
    users: list[list[int]] = [[] for _ in quotas]
    for p, m in enumerate(member_of):
        for s in m:
            users[s].append(p)
    closed: set[tuple[str, int]] = set()  # nothing reached from here has room, and so it stays
    for use in range(1, repeats + 1):
        for start in range(len(capacity)):
            while taken[start] < use * capacity[start]:
                came: dict[tuple[str, int], tuple[str, int] | None] = {("set", start): None}
                queue, end = deque([("set", start)]), None
                while queue and end is None:
                    kind, i = at = queue.popleft()
                    if kind == "source" and left[i] > 0:
                        end = at
                        break
                    near = [("source", s) for s in member_of[i]] if kind == "set" else [("set", p) for p in users[i] if sent[p][i] > 0]
                    for x in near:
                        if x not in came and x not in closed:
                            came[x] = at
                            queue.append(x)
                if end is None:
                    closed.update(came)
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()
                back = [sent[path[i + 1][1]][path[i][1]] for i in range(1, len(path) - 1, 2)]
                amount = min([use * capacity[start] - taken[start], left[end[1]], *back])
                for i in range(0, len(path) - 1, 2):
                    sent[path[i][1]][path[i + 1][1]] += amount
                for i in range(1, len(path) - 1, 2):
                    sent[path[i + 1][1]][path[i][1]] -= amount
                taken[start] += amount
                left[end[1]] -= amount
    return taken


def _routing(repeats: int):
    """Routes all sets of some groups of sources; rows are ``(set, size, number, quota)``, one for each source of a set."""

    def words(rows: pd.DataFrame) -> pd.DataFrame:
        quotas = rows.drop_duplicates("number").sort_values("number")
        sets = rows.sort_values(["set", "number"]).assign(place=lambda r: quotas["number"].searchsorted(r["number"])).groupby("set")
        sizes, members = sets["size"].first(), sets["place"].agg(list)
        return pd.DataFrame({"set": sizes.index, "size": sizes.to_numpy(), "words": route(sizes.tolist(), members.tolist(), quotas["quota"].tolist(), repeats)})

    return words


def word_count(text):
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_documents(docs: DataFrame, id_col: str, text_col: str, sources_col: str, weights: tuple = WEIGHTS, share: float = SHARE, repeats: int = REPEATS, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """What the mix takes of each document, and the target of each source.

    ``sources_col`` is an array of strings; null stands for a source of its own.
    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words.  Returns ``(id, sources, size, taken)`` for every
    row and ``(source, source_size, target)``.  ``taken`` counts repeated words;
    it is at most ``repeats`` times the size.  One document per set of sources
    may be taken in part.  A document without words or sources gives none.  Other
    columns are not read.
    Reruns select the same documents.
    """
    spark = docs.sparkSession
    sized = stored(
        docs.select(F.col(id_col).alias("id"), F.sort_array(F.array_distinct(F.coalesce(F.col(sources_col), F.array().cast("array<string>")))).alias("sources"), word_count(F.col(text_col)).alias("size"))
        .withColumns({"set": F.to_json("sources"), "order": F.xxhash64(F.lit(seed), "id")}),
        "sizes",
    )
    sets = stored(sized.groupBy("set").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")), "sets")
    members = sets.select("set", "size", F.explode("sources").alias("source"))
    sums = members.groupBy("source").agg(F.sum("size").alias("source_size"))
    # These ids count up within each partition of the order, and hold its number above 33 bits.
    ordered = stored(sums.orderBy(F.col("source").isNull(), "source").withColumn("place", F.monotonically_increasing_id()), "sources")
    counts = sorted(ordered.groupBy(F.shiftright("place", 33).alias("part")).count().collect())
    offsets = spark.createDataFrame([(part, sum(n for _, n in counts[:i])) for i, (part, _) in enumerate(counts)], "part long, offset long")
    number = F.col("offset") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (number % len(weights) + 1).cast("int"))
    weighed = ordered.join(F.broadcast(offsets), F.shiftright("place", 33) == F.col("part")).select("source", "source_size", number.alias("number"), weight.alias("weight"))
    total = share * (sets.agg(F.sum("size")).first()[0] or 0)
    goals = stored(with_targets(weighed, total, repeats).withColumn("quota", F.rint("target").cast("long")), "targets")

    quotas = members.select("set", "size", F.col("source").alias("member")).join(goals, F.col("member").eqNullSafe(F.col("source")))
    others = Window.partitionBy("set")
    links = quotas.withColumn("first", F.min("number").over(others)).select(F.col("first").alias("a"), F.col("number").alias("b"))
    groups = connected_components(links)
    # A task routes whole groups of connected sources; a group has a row for each of its sets, however many documents they hold.
    grouped = quotas.join(groups, F.col("number") == F.col("node"), "left").withColumn("batch", F.xxhash64(F.coalesce("component", "number")) % int(spark.conf.get("spark.sql.shuffle.partitions")))
    routed = grouped.select("batch", "set", "size", "number", "quota").groupBy("batch").applyInPandas(_routing(repeats), "set string, size long, words long")
    plan = stored(routed.selectExpr("set as own_set", "words div greatest(size, 1) as whole", "words % greatest(size, 1) as rest"), "plan")

    # The documents of a set come in a seeded order; a histogram of it finds where the rest of the quota ends.
    bucket = F.shiftrightunsigned("order", 52)
    before = Window.partitionBy("set").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        sized.groupBy("set", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .join(plan, F.col("set") == F.col("own_set"))
        .where("before <= rest and rest < before + words")
        .select(F.col("set").alias("cut_set"), F.col("bucket").alias("cut"), "before")
    )
    placed = (
        sized.join(plan, F.col("set") == F.col("own_set"), "left")
        .join(stored(cuts, "cuts"), F.col("set") == F.col("cut_set"), "left")
        .withColumn("bucket", bucket)
    )
    earlier = Window.partitionBy("set").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    at_cut = placed.where("bucket = cut").withColumn("room", F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    others = placed.where("cut is null or bucket <> cut").withColumn("room", F.when(F.col("bucket") < F.col("cut"), F.col("size")).otherwise(F.lit(0)))
    extra = F.greatest(F.lit(0), F.least("room", "size"))
    chosen = others.unionByName(at_cut).select("id", "sources", "size", (F.coalesce("whole", F.lit(0)) * F.col("size") + extra).alias("taken"))
    return chosen, goals.select("source", "source_size", "target")


def mix_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every stored document, with its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("sources", F.array("source"))
    chosen, goals = mix_documents(docs, "doc_id", "text", "sources")
    return chosen.join(goals, F.element_at("sources", 1).eqNullSafe(F.col("source"))).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
