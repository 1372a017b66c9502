"""Exact token counts from a byte-level BPE tokenizer compiled to finite-state transducers.

The splitter finds the pre-tokens (pieces) of all texts in a batch at once, using a prefix scan over state maps. The
merge transducer counts the tokens emitted for each distinct piece. A prefix sum over the pieces then gives the count
per text. Token lists are never materialised.
"""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from hazeline.llm.arrays import lengths_to_offsets
from hazeline.llm.merges import Merge, MergeTransducer
from hazeline.llm.splitter import Splitter
from hazeline.llm.texts import annotate, code_points

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


@dataclass(frozen=True)
class TokenizerRules:
    """A tokenizer's ranked ``merges`` and its ``special`` tokens, which count as one token wherever they occur."""

    merges: list[Merge]
    special: tuple[str, ...]

    @classmethod
    def read(cls, path: str | None = None) -> "TokenizerRules":
        """Read a ``tokenizers`` JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        path = path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer without normalizer and further options"
            )
        alphabet = _byte_alphabet()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            tuple(token.translate(alphabet).encode("latin-1") for token in pair)
            for pair in pairs
        ]
        return cls(merges, tuple(token["content"] for token in config["added_tokens"]))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _byte_alphabet() -> dict[int, int]:
    """Map code points from 256 up back to the space and non-printable Latin-1 bytes they encode in vocabulary files."""
    escaped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {256 + i: byte for i, byte in enumerate(escaped_bytes)}


def count_tokens(
    documents: DataFrame,
    tokenizer: str | None = None,
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Compute ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's full ``text``, using the given tokenizer file.

    No BOS or EOS token is added, and a special token in the text counts as one. Both counts are 0 for null and empty
    texts. Duplicate rows are counted separately, columns outside ``keep`` are ignored, and empty input produces empty
    output. The file is read once on the driver; executors need neither the file nor the tokenizer library.
    """
    rules = TokenizerRules.read(tokenizer)
    splitter = Splitter.compiled(ByteLevel(add_prefix_space=False))
    special_pattern = "|".join(
        map(re.escape, sorted(rules.special, key=len, reverse=True))
    )
    # Broadcast the vocabulary-sized merge list. Workers cache it across tasks, along with the transitions built so far.
    broadcast = documents.sparkSession.sparkContext.broadcast({"merges": rules.merges})

    def count_batch(texts: list[str]) -> dict:
        if "transducer" not in broadcast.value:
            broadcast.value["transducer"] = MergeTransducer(broadcast.value["merges"])
        token_counts = tokens_per_text(
            texts, splitter, broadcast.value["transducer"], special_pattern
        )
        return {
            "n_bytes": [len(text.encode()) for text in texts],
            "n_tokens": token_counts,
        }

    return annotate(documents, count_batch, "n_bytes bigint, n_tokens bigint", keep)


def tokens_per_text(
    texts: list[str], splitter: Splitter, merges: MergeTransducer, special_pattern: str
) -> np.ndarray:
    """Count the tokens in each text, treating each match of ``special_pattern`` as one token."""
    segments_by_text = [
        re.split(special_pattern, text) if special_pattern else [text] for text in texts
    ]
    segments = [
        segment for text_segments in segments_by_text for segment in text_segments
    ]
    # Each segment ends with a one-token separator that represents either a special token or the end of the text.
    codes, segment_offsets = code_points(segments)
    starts = np.flatnonzero(splitter.piece_starts(codes, segment_offsets[1:] - 1))

    encoded = "\n".join([*segments, ""]).encode()
    char_offsets = np.flatnonzero(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80)
    offsets = np.append(char_offsets[starts], len(encoded))
    pieces = pa.Array.from_buffers(
        pa.large_binary(),
        len(starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(encoded)],
    )
    pieces = pieces.dictionary_encode()
    _, offsets_buffer, data_buffer = pieces.dictionary.buffers()
    dictionary_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(pieces.dictionary) + 1
    )
    token_counts = merges.count(
        np.frombuffer(data_buffer, np.uint8), dictionary_offsets
    )

    token_offsets = lengths_to_offsets(token_counts[pieces.indices.to_numpy()])
    text_offsets = segment_offsets[
        lengths_to_offsets([len(text_segments) for text_segments in segments_by_text])
    ]
    return np.diff(token_offsets[np.searchsorted(starts, text_offsets)]) - 1
