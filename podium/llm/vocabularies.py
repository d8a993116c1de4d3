"""Where tokenizer files lie."""

from __future__ import annotations

import os


def vocabulary(path: str | None, name: str) -> str:
    """``path``, or by default the file ``name`` in the folder that the
    environment variable TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)
