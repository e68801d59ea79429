"""Load tokenizer files for the `sentencepiece` (.model) and `tokenizers` (.json) libraries."""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_LIBRARY_BY_EXTENSION = {".model": "sentencepiece", ".json": "tokenizers"}


@dataclass(frozen=True)
class TokenizerFile:
    """Tokenizer file contents, serialised with each task so executors do not need the file."""

    library: str
    content: bytes

    @classmethod
    def load(cls, name: str, base_dir: str | None = None) -> "TokenizerFile":
        """Read a local file, resolving a relative `name` against `base_dir` or `$TOKENIZER_DIR`."""
        path = Path(base_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR, "")) / name
        if path.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
        return cls(_LIBRARY_BY_EXTENSION[path.suffix], path.read_bytes())

    @property
    def version(self) -> str:
        """A digest of the file contents and library version, which determine the tokenization."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def counter(self) -> Callable[[str], int]:
        """Return a token-counting function with no added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.content)
            return lambda text: len(processor.encode(text))

        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: len(tokenizer.encode(text, add_special_tokens=False))
