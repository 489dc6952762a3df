"""Locate and read tokenizer files."""

import os
from pathlib import Path


def read_tokenizer_file(filename: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from ``directory``, which defaults to ``$TOKENIZER_DIR``.

    The file only needs to exist on the driver; operators broadcast its contents.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()
