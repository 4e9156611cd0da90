"""Language identification in two steps: the family first, then the language within it.

Texts are described by hashed letter n-grams.  Linear support vector machines
decide between every two families, and within the winning family between every
two of its languages; the side with most decisions wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from reelrec.llm.stored import stored, tidy

#: Closely related languages; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
UNKNOWN = "und"
#: About this many labelled rows of each language are used for fitting.
SAMPLE = 600
SIZE = 2048
BLOCK = 1 << 20


def letter_table() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def describe(text: str | None, letters: np.ndarray) -> np.ndarray | None:
    """Counts of the whole text's letter n-grams, n from 1 to 3, as a unit vector; None without letters."""
    counts = np.zeros(SIZE, np.int64)
    for at in range(0, len(text or ""), BLOCK):
        codes = np.frombuffer(text[at : at + BLOCK].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        own = np.concatenate([[0], np.where(letters[codes], codes, 0), [0]]).astype(np.uint32)
        middle = own[1:-1] > 0
        one, two = own * np.uint32(2654435761), own * np.uint32(2246822519)
        three = one[1:-1] ^ (two[:-2] >> np.uint32(3)) ^ (two[2:] << np.uint32(5))
        pair = one[1:-1] ^ (two[2:] >> np.uint32(7))
        for grams in (one[1:-1], pair, three):
            counts += np.bincount(((grams * np.uint32(3266489917)) >> np.uint32(21))[middle], minlength=SIZE)
    norm = float(np.sqrt((counts.astype(np.float64) ** 2).sum()))
    return counts / norm if norm else None


@F.pandas_udf(ArrayType(DoubleType()))
def _described(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    letters = letter_table()
    for batch in texts:
        yield batch.map(lambda t: describe(t, letters))


class Model:
    """The machines of each choice, by the names they tell apart."""

    def __init__(self, families: dict[str, list[str]]) -> None:
        self.families = families
        self.machines: dict[tuple[str, str], tuple[np.ndarray, float]] = {}

    def choose(self, names: list[str], x: np.ndarray) -> tuple[str, float]:
        """The name that wins most decisions, then by most margin, and how sure the closest one was."""
        if len(names) == 1:
            return names[0], 1.0
        margins = {n: [] for n in names}
        for a, b in combinations(names, 2):
            weights, shift = self.machines[a, b]
            margin = float(weights @ x + shift)
            margins[a].append(margin)
            margins[b].append(-margin)
        best = max(names, key=lambda n: (sum(m > 0 for m in margins[n]), sum(margins[n])))
        return best, float(1 / (1 + np.exp(-np.clip(2 * min(margins[best]), -30, 30))))

    def predict(self, x: np.ndarray | None) -> tuple[str, float]:
        if x is None or not self.families:
            return UNKNOWN, 0.0
        family, sure = self.choose(sorted(self.families), x)
        language, surer = self.choose(self.families[family], x)
        return language, sure * surer


def fit(labelled: DataFrame, text_col: str, lang_col: str, key: Column, sample: int = SAMPLE) -> Model:
    """Fit the machines to about ``sample`` rows of each language in ``labelled``.

    ``key`` decides which rows these are, so reruns use the same ones.  Rows
    without a language or without a letter are not used.  A table without usable
    rows gives a model that knows no language.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not counts:
        return Model({})
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample / n))))
    drawn = labelled.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < share[F.col(lang_col)] * (1 << 30))
    rows = stored(drawn.select(F.col(lang_col).alias("lang"), _described(F.col(text_col)).alias("grams")).where("grams is not null"), "language-sample")
    known = sorted(r[0] for r in rows.select("lang").distinct().collect())
    of = {lang: f for f, langs in FAMILIES.items() for lang in langs}
    families: dict[str, list[str]] = {}
    for lang in known:
        families.setdefault(of.get(lang, f"only {lang}"), []).append(lang)
    model = Model(families)
    vectors = rows.select("lang", array_to_vector("grams").alias("features")).coalesce(4).cache()
    svm = LinearSVC(maxIter=40, regParam=1e-4, standardization=False)

    def separate(a: str, b: str, ours: list[str], theirs: list[str]) -> None:
        pair = vectors.where(F.col("lang").isin(ours + theirs)).withColumn("label", F.col("lang").isin(ours).cast("double"))
        machine = svm.fit(pair)
        model.machines[a, b] = machine.coefficients.toArray(), machine.intercept

    for a, b in combinations(sorted(families), 2):
        separate(a, b, families[a], families[b])
    for langs in families.values():
        for a, b in combinations(langs, 2):
            separate(a, b, [a], [b])
    vectors.unpersist()
    return model


def predicted(text: Column, model: Model) -> Column:
    """A struct of ``lang`` and ``score`` for each whole text; ``und`` and 0 for null and for texts without a letter."""

    families, machines = model.families, model.machines

    @tidy
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own, letters = Model(families), letter_table()
        own.machines = machines
        for batch in texts:
            yield pd.DataFrame([own.predict(describe(t, letters)) for t in batch], columns=["lang", "score"])

    return F.pandas_udf(predict, "lang string, score double")(text)


def held_out(id_col: Column) -> Column:
    """Whether a document is kept away from fitting: one in four, by its id."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """``docs`` with columns ``held_out``, ``lang_pred`` and ``score``, learnt from its own labelled rows that are not held out.

    Columns that have these names already are replaced, and one called ``found`` is dropped.
    """
    model = fit(docs.where(~held_out(F.col("doc_id"))), "text", "lang", F.col("doc_id"))
    found = docs.withColumn("found", predicted(F.col("text"), model))
    return found.withColumns({"held_out": held_out(F.col("doc_id")), "lang_pred": F.col("found.lang"), "score": F.col("found.score")}).drop("found")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every stored document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    return identify_languages(docs).select("doc_id", "held_out", "lang_pred", "score")
