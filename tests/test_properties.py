"""Property checks with generated input, each example evaluated as one Spark job."""

from __future__ import annotations

from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeshift.functions import crypto
from lakeshift.functions.columns import quantize_decimal

decimal_text = st.decimals(min_value=Decimal("-99999.99999"), max_value=Decimal("99999.99999"),
                           places=5, allow_nan=False, allow_infinity=False).map(str)


@settings(max_examples=8, deadline=None)
@given(st.lists(decimal_text, min_size=1, max_size=40), st.integers(min_value=0, max_value=4))
def test_quantize_matches_half_even_on_text(spark, texts, scale):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(quantize_decimal(F.col("t"), 12, scale)).collect()]
    want = [Decimal(t).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_EVEN) for t in texts]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=60)), min_size=1, max_size=30))
def test_decrypt_undoes_encrypt(spark, texts):
    key = F.lit(b"p" * 16)  # made-up key for the test
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    back = df.select("i", crypto.decrypt(crypto.encrypt(F.col("t"), key), key).alias("t"))
    assert sorted(back.collect()) == sorted(df.collect())
