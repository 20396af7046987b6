import os
import re

import pytest

# Made-up texts: empty, blank, very long, repeated, and with marks that tokenizers or templates use.
ODD_TEXTS = [
    None, "", "   \n\t ", "!?", "one", "One two THREE four", "a  b   c \n d", "'s don't we'll  'x ",
    "<|endoftext|> in  the middle<|endoftext|>", "naïve café – 日本語 🙂 ١٢", "x" * 9000, "lorem ipsum dolor " * 3000,
    "the cat sat on the mat and looked at the other cat", "the cat sat on the mat and looked at the other cat",
]


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with a null id, a repeated row and columns named like results."""
    rows = [(i, text, "x", 0.5, -1) for i, text in enumerate(ODD_TEXTS)]
    rows += [(None, "no id but some words", None, None, None), rows[5]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, n_tokens int")


def words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
