"""Read tokenizer files in the JSON format of the tokenizers library."""

import os
from pathlib import Path


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read the tokenizer definition from `filename` in `directory` (default: $TOKENIZER_DIR).

    Operators ship the definition to the executors, so only the driver needs the file.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )
