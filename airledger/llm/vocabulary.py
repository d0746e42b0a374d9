"""Load BPE vocabularies from ``tokenizers`` and ``tiktoken`` files.

A vocabulary embeds its file's content, so only the machine that loads it needs access to the file.
"""

import base64
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

WordEncoder = Callable[[list[str]], list[list[int]]]

# Java regexes for splitting text without changing its token ids: on whitespace if the tokenizer
# drops it, and otherwise before a space that follows a word.
_WHITE_SPACE_PATTERN = r"[ \t\r\n]+"
SPACE_BOUNDARY_PATTERN = r"(?U)(?= )(?<=\S)"

# Pre-tokenizer patterns for the two supported tokenizer types.
_SPLIT_DROPPING_SPACES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT_KEEPING_SPACES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Limit the file size because the vocabulary is broadcast.
_MAX_FILE_BYTES = 64 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer data needed to encode text word by word and decode token ids."""

    word_boundary: str
    build_encoder: Callable[[], WordEncoder]
    pieces: dict[int, bytes]
    piece_separator: bytes

    @property
    def first_free_id(self) -> int:
        return max(self.pieces) + 1


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a ``.json`` or ``.tiktoken`` vocabulary from ``directory`` (default: $TOKENIZER_DIR).

    Raises ValueError if the tokenizer is not known to encode words independently.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"], filename)
    if path.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large to be sent to every executor")
    content = path.read_text(encoding="utf-8")
    return (
        _load_tiktoken_vocabulary(content)
        if path.suffix == ".tiktoken"
        else _load_json_vocabulary(content)
    )


def _load_tiktoken_vocabulary(content: str) -> Vocabulary:
    lines = map(str.split, content.splitlines())
    pieces = {int(rank): base64.b64decode(piece) for piece, rank in lines}
    return Vocabulary(
        SPACE_BOUNDARY_PATTERN, partial(_build_tiktoken_encoder, pieces), pieces, b""
    )


def _load_json_vocabulary(content: str) -> Vocabulary:
    config = json.loads(content)
    model = config["model"]
    decoder = config["decoder"]
    if (
        model["type"] != "BPE"
        or model["dropout"]
        or decoder
        and decoder["type"] != "ByteLevel"
    ):
        raise ValueError(
            "the tokenizer must be BPE without dropout, decoding by bytes if at all"
        )

    unicode_to_byte = _byte_alphabet()
    pieces = {
        token_id: (
            token.translate(unicode_to_byte).encode("latin-1")
            if decoder
            else token.encode()
        )
        for token, token_id in model["vocab"].items()
    }
    pieces |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    build_encoder = partial(_build_huggingface_encoder, content)
    return Vocabulary(
        _infer_word_boundary(config), build_encoder, pieces, b"" if decoder else b" "
    )


def _infer_word_boundary(config: dict) -> str:
    pre_tokenizer = config["pre_tokenizer"] or {}
    first_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
    tokens_span_whitespace = any(
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in config["added_tokens"]
    )
    if not tokens_span_whitespace:
        if (
            first_step.get("pattern") == {"Regex": _SPLIT_DROPPING_SPACES}
            and first_step["invert"]
        ):
            return _WHITE_SPACE_PATTERN
        preserves_text = not (
            config["normalizer"] or first_step.get("add_prefix_space")
        )
        if first_step.get("use_regex") and preserves_text:
            return SPACE_BOUNDARY_PATTERN
    raise ValueError(
        "this tokenizer may join words, so its texts cannot be encoded word by word"
    )


def _byte_alphabet() -> dict[int, int]:
    """Map byte-level BPE placeholder code points (U+0100 onwards) to their unprintable bytes."""
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, start=256))


def _build_tiktoken_encoder(pieces: dict[int, bytes]) -> WordEncoder:
    import tiktoken

    ranks = {piece: rank for rank, piece in pieces.items()}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_SPLIT_KEEPING_SPACES, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda words: [encoding.encode_ordinary(word) for word in words]


def _build_huggingface_encoder(content: str) -> WordEncoder:
    import tokenizers

    # Disable tokenizer parallelism, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Disable the word cache: words are already deduplicated, and it would outlive the task.
    tokenizer.model._resize_cache(0)
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return lambda words: [encoding.ids for encoding in encode(words)]
