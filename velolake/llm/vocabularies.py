"""Load vocabulary files for public tokenizers."""

import os
from pathlib import Path


def read_vocabulary(filename: str, directory: str | None = None) -> bytes:
    """Read ``filename`` from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Operators broadcast the returned bytes, so executors do not need a copy of the file.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()
