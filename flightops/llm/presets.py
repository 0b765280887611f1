"""Production parameters shared by the predefined queries and the corpus pipeline."""

from __future__ import annotations

import os

from flightops.llm.mixing import MixConfig, cyclic_weights
from flightops.llm.simhash import SimHash

QUALITY_FOLDS = 5
QUALITY_THRESHOLD = 0.3
LANGUAGE_MODEL_FOLDS = 10
LANGUAGE_MODEL_ORDER = 3
SHARDS = 8
DEDUP_KEEP_STRATEGY = "largest"
SIMHASH = SimHash(shingle_words=4, max_distance=4, seed=42)
MIX_CONFIG = MixConfig(cyclic_weights([5, 2, 1]), volume=1.5, max_epochs=2)
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
TOKENIZER = "word_bpe_49k.json"


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise LookupError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER}")
    return os.path.join(tokenizer_dir, TOKENIZER)
