"""Vocabulary file locations for public tokenizers."""

import os
from pathlib import Path

BYTE_LEVEL_BPE = "byte_bpe_50k.json"
SENTENCE_PIECES = "piece_bpe_32k.model"


def get_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path to a file in ``directory`` (default: ``$TOKENIZER_DIR``). Executors never open the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)
