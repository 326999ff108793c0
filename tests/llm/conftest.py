import random

import pytest

# Made-up texts; the credentials in them are invented and open nothing.
KEY = "AKIA" + "QWERTY0123456789"
ODD = [
    None,
    "",
    " \t\n ",
    "x",
    "42 !?",
    "Émile Ünal ſecret: abcdefgh  token = token : abcdefgh",
    "password: 'hunter2secret' API_KEY=\"abc\" api_key=abcdef passwd:abcde secret  =  Zz9+/_.=-x",
    f"é{KEY} AKIASHORT {KEY}x deadbeefdeadbeefdeadbeef 0123456789abcdef0123456789abcdef0",
    "token: deadbeefdeadbeefdeadbeefdeadbeef 😀 token:abcdefg",
    "MIT License, mit-license; GNU General\nPublic License; CC BY CC BY-NC 4.0 apache license2 Apache   License",
    "Released under the MIT License.\nReleased under the MIT License.\r\n\nx",
    "a b c d e a b c d e a b c d",
    "one two three four five six seven eight nine ten # * | <>",
    "line one\nline one\n \nline two\nline one ",
    "tab\tvt\x0bff\x0ccr\rnb sp ls\x1cfs\x85nel end",
    "  two  spaces ▁ under \u0000 nul 漢字 \U0001f600\n\nThe end ",
]


def prose(seed: int, n: int) -> str:
    """Invented words in sentences."""
    draw = random.Random(seed)
    parts = ["an", "be", "co", "di", "er", "fa", "ing", "ly", "th", "on"]
    words = ["".join(draw.choice(parts) for _ in range(draw.randint(1, 3))) for _ in range(n)]
    return " ".join(w + draw.choice(["", "", "", "", ".", ",", ".\n"]) for w in words)


def texts() -> list[str | None]:
    return [*ODD, *[prose(i, 5 * i + 3) for i in range(30)], prose(7, 40_000), ODD[6], ODD[6]]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd and ordinary texts, repeated rows among them, with columns named like those of results."""
    rows = [(i, t, ["en", "de", None][i % 3], ["b", "a", None, "é"][i % 4], 1, "x") for i, t in enumerate(texts())]
    rows.append(rows[6])
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, size int, findings string"
    ).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


def folder_with(tmp_path_factory, docs) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory, odd_docs):
    return folder_with(tmp_path_factory, odd_docs)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory, no_docs):
    return folder_with(tmp_path_factory, no_docs)


@pytest.fixture(scope="session")
def corpus(data_dir):
    """The text of a small corpus by document."""
    import pyarrow.parquet as pq

    return pq.read_table(f"{data_dir}/sf0.01/documents.parquet").to_pylist()
