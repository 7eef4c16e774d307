"""A Spark session whose Python workers can import the library, and small tables of awkward documents."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row int"


@pytest.fixture(scope="session")
def spark():
    os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getConf().get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-tests-"))
    return session


def prose(seed: int, words: int) -> str:
    """Made-up prose for the tests: ``words`` words, some of them function words."""
    state, out = seed * 7919 + 1, []
    for i in range(words):
        state = (state * 1103515245 + 12345) % 2**31
        out.append("the" if i % 7 == 0 else "".join(chr(97 + (state >> s) % 26) for s in (3, 8, 13, 18, 22)))
    return " ".join(out)


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Made-up texts: missing, empty, repeated, equal but for white space, near copies, and a long one."""
    base = prose(1, 300)
    return [
        None,
        "",
        " \n\t ",
        base,
        base,
        base.replace(" ", "\n  ", 3),
        base.replace(" the ", " a ", 1),
        "word " * 400,
        "### $$$ one two %%% " * 30,
        prose(2, 12_000),
        prose(3, 80) + "\n" + base,
        "Grüße, naïve café — 日本語 \U0001f600 <|endoftext|> it's 12345\r\n\r\n  end ",
        "x" * 70_000,
    ]


@pytest.fixture(scope="session")
def docs(spark, odd_texts):
    """The odd texts with extra columns whose names the operators use themselves, and one row twice."""
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", None, "mine", i) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
