"""Property checks against plain-Python statements of the rules."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riverbed.functions.logic import parse_bool_text
from riverbed.functions.text import slug

WORDS = ["true", "yes", "on", "1", "false", "no", "off", "0", "t", "tr", "tru", "y", "ye", "f", "fa", "fal", "fals",
         "n"]


def expected_bool(text):
    word = text.strip().lower()
    if word in ("true", "yes", "on", "1") or (word and ("true".startswith(word) or "yes".startswith(word))):
        return True
    if word in ("false", "no", "off", "0") or (word and ("false".startswith(word) or "no".startswith(word))):
        return False
    raise ValueError(text)


spelled = st.builds(
    lambda w, upper, left, right: " " * left + (w.upper() if upper else w) + "\t" * right,
    st.sampled_from(WORDS), st.booleans(), st.integers(0, 2), st.integers(0, 2))


@settings(max_examples=5, deadline=None)
@given(st.lists(spelled, min_size=50, max_size=80))
def test_bool_text_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_bool_text(F.col("v"))).collect()]
    assert got == [expected_bool(t) for t in texts]


def test_slugs(spark):
    cases = {"Daily Sales": "daily-sales", "  Plan (v2)  ": "plan-v2", "a_b-C": "a_b-c", "!!!": "unknown", "": "unknown", "Año 1": "a-o-1"}
    df = spark.createDataFrame([(t,) for t in cases], "v string")
    assert [r[0] for r in df.select(slug(F.col("v"))).collect()] == [*cases.values()]
