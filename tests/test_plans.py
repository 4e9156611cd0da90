"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import re
from reelrec.plans import catalogue
from reelrec.plans.startup import split_of
from reelrec.sources.tables import read_keyed_ratings
from tests.conftest import data_dir

D = data_dir("sf0.01")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _nodes(text: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", text, flags=re.M)


def test_rating_counts_prune_and_aggregate_before_shuffle(spark):
    text = plan(catalogue.movie_rating_counts(spark, D))
    assert "ReadSchema: struct<movie_id:bigint>" in text
    nodes = _nodes(text)
    first_agg = nodes.index("HashAggregate")
    first_exchange = nodes.index("Exchange")
    assert first_agg < first_exchange


def test_split_is_a_projection(spark):
    text = plan(split_of(read_keyed_ratings(spark, D)))
    assert "Exchange" not in _nodes(text)
    assert "loaded_at" not in text.split("ReadSchema:")[1].splitlines()[0]
