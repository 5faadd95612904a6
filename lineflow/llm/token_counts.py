"""Exact token counts for every prefix of a text, for byte-level BPE tokenizers.

Truncating a text changes its last tokens, so the tokens of a prefix are not a prefix of the tokens.
However, an encoding without its last token is still a valid encoding, and only one token can end a
prefix while staying compatible with the last token of the remainder (Berglund and van der Merwe,
2023). Each prefix count can therefore be derived from a shorter one. Once the counts are stored,
truncation and token budget queries run in plain Spark SQL, without a tokenizer.
"""

import json
from array import array
from collections.abc import Iterator
from functools import lru_cache
from math import inf
from operator import sub
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from lineflow.llm.arrays import sizes_to_offsets, to_list_array

# The byte-level pre-tokenization pattern, with placeholders for the letter and number classes.
_SPLIT_PATTERN_TEMPLATE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
)
_WHITESPACE_RUN_PATTERN = regex.compile(r"\s\s++")
# Maximum entries in each of a worker's LRU caches (pieces and token pairs): about 150 MB in total.
_CACHE_SIZE = 1 << 18


def add_prefix_token_counts(
    documents: DataFrame, tokenizer_file: str | Path
) -> DataFrame:
    """Add ``prefix_tokens`` and ``n_tokens`` columns, using a ``tokenizers`` JSON file.

    ``prefix_tokens[k]`` (zero-based) is the token count of the first k characters of ``text``
    encoded on their own. No special tokens are added, and one that appears in the text counts as a
    single token. Null text is treated as empty, and long texts are processed in full. Duplicate
    rows get the same counts, existing output columns are overwritten, and empty input produces
    empty output.
    """
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(
        PrefixCounter(tokenizer_file)
    )

    def count_prefix_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = broadcast_counter.value.with_memory()
        for texts in batches:
            rows = [counter.counts(text or "") for text in texts.to_pylist()]
            flat_counts = np.concatenate([np.empty(0, np.int32), *rows])
            yield to_list_array(
                flat_counts, sizes_to_offsets([len(row) for row in rows])
            )

    # Mark the UDF nondeterministic so downstream uses of the counts do not recompute them.
    counts = F.arrow_udf(count_prefix_tokens, "array<int>").asNondeterministic()("text")
    with_counts = documents.withColumn("prefix_tokens", counts)
    return with_counts.withColumn(
        "n_tokens", F.element_at("prefix_tokens", -1).cast("long")
    )


def prefix_token_count(n_chars: Column | int) -> Column:
    """Look up the token count of a text's first ``n_chars`` characters in ``prefix_tokens``."""
    index = F.greatest(F.least(F.lit(n_chars), F.size("prefix_tokens") - 1), F.lit(0))
    return F.get("prefix_tokens", index.cast("int"))


def max_prefix_length(budget: Column | int) -> Column:
    """Return the length of the longest prefix within ``budget`` tokens, or null if it is negative.

    A longer prefix can have fewer tokens, so the search cannot stop at the first one over budget.
    """
    budget, text_length = F.lit(budget), F.size("prefix_tokens") - 1
    valid_lengths = F.transform(
        "prefix_tokens", lambda n_tokens, i: F.when(n_tokens <= budget, i)
    )
    return F.when(F.get("prefix_tokens", text_length) <= budget, text_length).otherwise(
        F.array_max(valid_lengths)
    )


def truncate(documents: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate ``text`` and its existing token counts to the longest prefix within ``budget``."""
    n_chars = F.size("prefix_tokens") - 1
    truncated_counts = F.slice(
        "prefix_tokens", 1, F.zeroifnull(max_prefix_length(budget)) + 1
    )
    return documents.withColumn("prefix_tokens", truncated_counts).withColumns(
        {
            "text": F.left("text", n_chars),
            "n_tokens": F.get("prefix_tokens", n_chars).cast("long"),
        }
    )


class PrefixCounter:
    """Counts the tokens of every prefix using a tokenizer's BPE merges, keyed by token bytes."""

    def __init__(self, tokenizer_file: str | Path):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens[::-1])) or '(?!)'})"
        )
        self._pieces = regex.compile(
            _SPLIT_PATTERN_TEMPLATE.format(L=r"\p{L}", N=r"\p{N}")
        )
        self._too_new = _build_unsupported_char_map()

        # Maps each token to the merge that produces it, as (rank, left token, right token).
        self._origins = {bytes([byte]): (-1, b"", b"") for byte in range(256)}
        symbol_to_byte = _build_byte_symbol_map()
        for rank, merge in enumerate(config["model"]["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left, right = (
                token.translate(symbol_to_byte).encode("latin-1") for token in pair
            )
            if {left, right} <= self._origins.keys() and self._stay_apart(left, right):
                self._origins[left + right] = rank, left, right

    def with_memory(self) -> "PrefixCounter":
        """Enable LRU caching of piece deltas and token pair checks for the worker's lifetime."""
        if "_steps" not in vars(self):
            self._steps = lru_cache(_CACHE_SIZE)(self._steps)
            self._stay_apart = lru_cache(_CACHE_SIZE)(self._stay_apart)
        return self

    def counts(self, text: str) -> np.ndarray:
        """Return the token count of each prefix of ``text``, from empty to full length."""
        parts = self._specials.split(text)
        counts = [np.zeros(1, np.int32)]
        for plain_text, special_token in zip(parts[::2], [*parts[1::2], ""]):
            pieces = self._split(plain_text)
            if plain_text:
                counts.append(
                    counts[-1][-1] + self._plain_counts(plain_text, pieces)[1:]
                )
            if special_token:
                # An incomplete special token is ordinary text and can merge with preceding text.
                tail = "".join(pieces[-2:])
                partial_text = tail + special_token[:-1]
                partial_counts = self._plain_counts(
                    partial_text, self._split(partial_text)
                )[len(tail) :]
                counts.append(
                    counts[-1][-1]
                    + np.append(partial_counts[1:] - partial_counts[0], np.int32(1))
                )
        return np.concatenate(counts)

    def _split(self, text: str) -> list[str]:
        if text.isascii() or self._too_new.keys().isdisjoint(map(ord, set(text))):
            return self._pieces.findall(text)
        matches = self._pieces.finditer(text.translate(self._too_new))
        return [text[match.start() : match.end()] for match in matches]

    def _plain_counts(self, text: str, pieces: list[str]) -> np.ndarray:
        deltas = np.frombuffer(bytes(2) + b"".join(map(self._steps, pieces)), np.int16)
        counts = deltas.cumsum(dtype=np.int32)
        # The last space of a whitespace run normally attaches to the next word, but a prefix that
        # ends there encodes the whole run as one piece.
        for run in _WHITESPACE_RUN_PATTERN.finditer(text):
            counts[run.end()] = counts[run.start()] + sum(
                array("h", self._steps(run[0]))
            )
        return counts

    def _steps(self, piece: str) -> bytes:
        """Return the token count delta for each character of ``piece``, packed as int16."""
        data = piece.encode()
        merges = self._origins
        is_compatible = self._stay_apart
        last_tokens, counts = [b""], [0]
        for end in range(1, len(data) + 1):
            for start in range(end - 1, -1, -1):
                token = data[start:end]
                if token in merges and (
                    not start or is_compatible(last_tokens[start], token)
                ):
                    break
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        if piece in ("'re", "'ve", "'ll"):
            # Without their last letter, these contractions are split into two pieces.
            counts[2] = 2
        if len(data) > len(piece):
            counts = [
                count for count, byte in zip(counts, data + b" ") if byte >> 6 != 2
            ]
        return array("h", map(sub, counts[1:], counts)).tobytes()

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Check whether two tokens are compatible: their concatenation encodes to the same pair.

        Undoes their merges in reverse order, checking that no merge across the token boundary
        would have been applied first.
        """
        merges, rank_limit = self._origins, inf
        while True:
            boundary_merge = merges.get(left + right)
            if (
                boundary_merge
                and boundary_merge[1] == left
                and boundary_merge[0] < rank_limit
            ):
                return False
            (left_rank, _, left_suffix), (right_rank, right_prefix, _) = (
                merges[left],
                merges[right],
            )
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [config.get("normalizer"), pre_tokenizer.get("add_prefix_space")]
    unsupported += map(model.get, model_options)
    for token in config["added_tokens"]:
        unsupported += map(token.get, ("lstrip", "rstrip", "single_word"))
    tokenizer_type = (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    )
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported):
        raise ValueError(
            "Prefix counts need a byte-level BPE tokenizer that changes no text"
        )


def _build_byte_symbol_map() -> dict[int, int]:
    """Map the code points (256 and up) that tokenizer files use for unprintable bytes to bytes."""
    unprintable = (
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    )
    return dict(enumerate(unprintable, 256))


def _build_unsupported_char_map() -> dict[int, str]:
    """Map letters and numbers missing from the tokenizer's Unicode version to a ``#`` symbol."""
    all_chars = np.arange(0x110000, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    alphanumerics = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    unsupported = pre_tokenizers.Split(
        Regex(r"[\p{L}\p{N}]+"), "removed"
    ).pre_tokenize_str(alphanumerics)
    return {ord(char): "#" for chars, _ in unsupported for char in chars}
