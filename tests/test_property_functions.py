"""Property checks of the column functions against plain Python on generated input."""

import re
import urllib.parse

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockroom.functions.naming import camel_case, snake_case_col
from stockroom.functions.paths import url_encode

TEXT = st.text(st.characters(blacklist_categories=("Cs",)), max_size=12)
SNAKE = st.from_regex(re.compile(r"[a-z]{1,6}(_[a-z]{1,6}){0,4}"), fullmatch=True)


@settings(max_examples=1, deadline=None)
@given(st.lists(TEXT, min_size=50, max_size=80))
def test_url_encode_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(url_encode(F.col("s"))).collect()]
    assert got == [urllib.parse.quote(t, safe="-._~") for t in texts]


@settings(max_examples=1, deadline=None)
@given(st.lists(SNAKE, min_size=50, max_size=80))
def test_provider_names_round_trip(spark, names):
    df = spark.createDataFrame([(camel_case(n),) for n in names], "n string")
    assert [r[0] for r in df.select(snake_case_col(F.col("n"))).collect()] == names
