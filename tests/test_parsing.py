"""The lenient number parsers against a plain-Python statement of their grammar, on random odd text."""

import random
import re
from decimal import Decimal

from pyspark.sql import functions as F

from lendmart.functions.parsing import parse_float_text, parse_int_text

BLANKS = " \t\n\x0b\f\r"
INT_BODY = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")


def _expected_int(text):
    if text is None:
        return None
    body = text.strip(BLANKS)
    if not INT_BODY.fullmatch(body) or len(body.split(".")[0].lstrip("+-")) > 20:
        return None
    value = int(Decimal(body))
    return value if -(2**31) <= value < 2**31 else None


def _random_text(rng):
    alphabet = "0123456789+-._ eE\tx"
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8)))


def test_parse_int_text_matches_grammar(spark):
    rng = random.Random(11)
    texts = [_random_text(rng) for _ in range(400)]
    texts += ["23", " 23.9 ", "-0.5", "+.5", "5.", "2147483647", "2147483648", "-2147483648", "1e2", "", None, "\t7\n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_int_text(F.col("t")).alias("v")).collect()}
    assert [got[i] for i in range(len(texts))] == [_expected_int(t) for t in texts]


def test_parse_float_text_accepts_only_numbers(spark):
    texts = ["1.5", "-2.5e3", " 7 ", "1e40", "NaN", "inf", "1.5f", "0x10", "_1", "", None, ".5", "5."]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_float_text(F.col("t")).alias("v")).collect()}
    # Infinite results (1e40) are turned into NULL by the conform step, not by the parser.
    assert [got[i] for i in range(len(texts))] == [1.5, -2500.0, 7.0, float("inf"), None, None, None, None, None, None, None, 0.5, 5.0]
