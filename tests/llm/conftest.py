import pytest

# Odd texts, made up for the tests: empty, blank, control characters, scripts
# outside the basic plane, one very long run without a space, many short words.
ODD_TEXTS = [
    None, "", " ", "\n\n \t", "a", "It's  they'LL we're 12 345", "Größe naïve Ёлка 漢字 🙂🙂", "x" * 5000, "' 's 'r 'v 're",
    "one two three four five", "<|endoftext|> </s>", "end of  line  ", "ab1 cd2!? " * 400, "\u0000​﻿",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with a repeated row, a missing id, and columns whose names
    clash with those the operators use."""
    rows = [(i, t, "x", 1.0) for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "one two three four five", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, word double")
