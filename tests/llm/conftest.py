import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n long, keep_id long, ids string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: nulls, empty and long texts, copies, and columns with clashing names."""
    prose = " ".join(f"word{i % 97} and{i % 13}" for i in range(300))
    texts = [None, "", "A b\tc", "a B\tc", "é É", prose, prose.upper(), prose + " more", "x" * 30_000,
             " ".join(["same"] * 5_000), "<|endoftext|> Σίσυφος ΣΑΣ é   ½ don't 12,5 ***",
             "word\x1cword", "\n\n", "1 2 3", None]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, 1, 2, "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer():
    from strandline.llm.queries import tokenizer_path
    return tokenizer_path()
