"""Production settings shared by the reports and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.corpus import read_table
from landfall.llm.factorization import FactorizationMachine
from landfall.llm.tokenizing import Vocabulary
from landfall.llm.toxicity import train_toxicity

TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
# Each source's sampling weight is proportional to the square root of its size.
MIX_EXPONENT = 0.5
SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")
# Hard filter: matching texts are dropped regardless of their quality score.
UNUSABLE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def held_out() -> Column:
    """Return whether ``doc_id`` is in the evaluation holdout (a third of the ids). False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> FactorizationMachine:
    """Train a toxicity model on the ``docs`` that have a label in ``data_dir`` and are not held out."""
    return train_toxicity(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~held_out())
    )


def vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return Vocabulary.from_file(path, EOS_TOKEN_ID, word_wise=True)
