"""The amount and number rules on generated texts, against a plain Python statement of them."""

import random
import re

from mobilytics.functions.parse import parse_amount, parse_number

ALPHABET = " 0123456789.-+eE,xN/\t"
NUMBER = re.compile(r"\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*")


def python_number(text):
    if text is None:
        return None
    m = NUMBER.fullmatch(text)
    if not m:
        return None
    try:
        return float(m.group(1))
    except (OverflowError, ValueError):
        return None


def python_amount(text):
    v = python_number(text)
    if v is None or v != v or not (-2147483649.0 < v < 2147483648.0):
        return None
    return int(v)  # int() cuts toward zero


def test_generated_texts(spark):
    rng = random.Random(20230101)
    texts = [None, "", " ", "2147483647", "-2147483648", "2147483648", "1e9", "9.99e8", "1e-3"]
    for _ in range(3000):
        n = rng.randint(1, 9)
        texts.append("".join(rng.choice(ALPHABET) for _ in range(n)))
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = df.select("v", parse_amount("v").alias("a"), parse_number("v").alias("n")).collect()
    for row in got:
        assert row.a == python_amount(row.v), row.v
        want_n = python_number(row.v)
        if want_n is None or abs(want_n) == float("inf"):
            assert row.n is None or abs(row.n) == float("inf"), row.v
        else:
            assert row.n == want_n, row.v
