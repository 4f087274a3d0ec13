"""Locate and read pretrained tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

# Limit the size because the vocabulary is copied to every executor.
MAX_VOCABULARY_BYTES = 64 * 2**20


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / filename)


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file as bytes. The file only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return Path(path).read_bytes()
