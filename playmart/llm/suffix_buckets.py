"""Range partitioning of corpus suffixes: splitter selection, serialization and bucket sorting."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playmart.llm.arrays import (
    flatten_bytes,
    counts_to_offsets,
    splitmix64,
    iter_run_slices,
)
from playmart.llm.suffixes import (
    SuffixRuns,
    iter_suffix_runs,
    get_max_run_sizes,
    find_repeated_runs,
)

SUFFIX_BATCH_SCHEMA = "bucket int, n_runs int, n_bytes bigint, content binary"
SPAN_SCHEMA = "doc_key bigint, text_key int, start int, end int"

# Header of a serialized run: its origin, suffix count and anchor offset relative to its start.
_HEADER_DTYPE = np.dtype(
    [
        ("doc_key", "<i8"),
        ("text_key", "<i4"),
        ("start", "<i4"),
        ("count", "<i2"),
        ("anchor", "<i2"),
    ]
)
_ORIGIN_FIELDS = ["doc_key", "text_key", "start"]
# Sentinel anchor for a known duplicate run, which is shuffled without its text.
_RESOLVED_MARKER = -1
_RUNS_PER_BATCH = 100_000
_CODEC = "zstd"

MAX_WINDOW = np.iinfo(_HEADER_DTYPE["count"]).max


@dataclass(frozen=True)
class TextChunks:
    """Document chunks concatenated in `data`, each with a header recording its origin."""

    data: bytes
    offsets: np.ndarray
    headers: np.ndarray

    @staticmethod
    def of(rows: pa.RecordBatch | pa.Table) -> TextChunks:
        data, offsets = flatten_bytes(rows["text"])
        headers = np.zeros(len(rows), _HEADER_DTYPE)
        for name in _ORIGIN_FIELDS:
            headers[name] = rows[name].to_numpy()
        return TextChunks(data.tobytes(), offsets, headers)

    def describe(self, runs: SuffixRuns) -> np.ndarray:
        """Build the header for each run."""
        chunk_idx = np.searchsorted(self.offsets, runs.start, "right") - 1
        headers = self.headers[chunk_idx]
        headers["start"] += runs.start - self.offsets[chunk_idx]
        headers["count"], headers["anchor"] = runs.count, runs.anchor - runs.start
        return headers


@dataclass(frozen=True)
class Splitters:
    """Sorted sample suffixes used as range bounds. Bucket n lies between splitters n - 1 and n."""

    window: int
    keys: np.ndarray
    headers: np.ndarray

    @staticmethod
    def choose(sample: TextChunks, window: int, samples_per_bucket: int) -> Splitters:
        """Choose evenly spaced splitters, adding more within hot cores that fill a whole bucket.

        A hot core's runs are split more finely, so the same number of bytes holds fewer suffixes.
        """
        run_sizes = get_max_run_sizes(window)
        if not sample.data:
            return Splitters(
                window, np.array([], f"S{len(run_sizes) * window}"), sample.headers
            )
        suffixes = SuffixRuns.joined(
            list(iter_suffix_runs(sample.data, sample.offsets, window))
        )
        suffixes = suffixes[np.argsort(suffixes.sort_keys(run_sizes), kind="stable")]
        keys = suffixes.sort_keys(run_sizes)
        indices = np.arange(len(suffixes))
        is_new_key = np.concatenate([[True], keys[1:] != keys[:-1]])

        step = samples_per_bucket
        is_splitter = indices % step == step - 1
        for depth in (1, 2):
            cores = suffixes.sort_keys(run_sizes[:depth])
            n_ties = np.searchsorted(cores, cores, "right") - np.searchsorted(
                cores, cores, "left"
            )
            is_hot = n_ties > step
            step = max(1, step * run_sizes[depth] // run_sizes[depth - 1])
            is_splitter |= is_hot & is_new_key & (indices % step == 0)
        return Splitters(
            window, keys[is_splitter], sample.describe(suffixes[is_splitter])
        )

    def bucket_range(self, prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last candidate bucket for each sort key prefix."""
        bounds = self.keys.astype(prefixes.dtype, copy=False)
        return np.searchsorted(bounds, prefixes, "left"), np.searchsorted(
            bounds, prefixes, "right"
        )

    def around(self, bucket: int) -> Iterator[tuple[np.ndarray, bytes]]:
        """Yield the header and window bytes of each splitter bounding a bucket."""
        for i in range(max(bucket - 1, 0), min(bucket + 1, len(self.keys))):
            yield self.headers[i : i + 1], self.keys[i : i + 1].tobytes()[
                -self.window :
            ]


def pack_suffixes(
    batches: Iterable[pa.RecordBatch], splitters: Splitters
) -> Iterator[pa.RecordBatch]:
    """Partition all suffixes by bucket into compressed `SUFFIX_BATCH_SCHEMA` records."""
    for batch in batches:
        chunks = TextChunks.of(batch)
        for runs in _batch_runs(
            iter_suffix_runs(chunks.data, chunks.offsets, splitters.window)
        ):
            yield from _partition_runs(runs, chunks, splitters, depth=0)


def find_repeated_spans_in_bucket(records: pa.Table, splitters: Splitters) -> pa.Table:
    """Return the spans covered by a bucket's repeated suffixes as `SPAN_SCHEMA` rows.

    Equal suffixes land in different buckets only if they equal the splitter between them, so
    including both bounding splitters in the sort finds duplicates across bucket boundaries.
    """
    header_parts, text_parts = [], []
    for record in records.to_pylist():
        content = pa.decompress(record["content"], record["n_bytes"], _CODEC)
        header_parts.append(np.frombuffer(content, _HEADER_DTYPE, record["n_runs"]))
        text_parts.append(content[header_parts[-1].nbytes :])
    headers = np.concatenate(header_parts)
    for header, splitter_text in splitters.around(records["bucket"][0].as_py()):
        if not (headers[_ORIGIN_FIELDS] == header[_ORIGIN_FIELDS])[
            headers["anchor"] != _RESOLVED_MARKER
        ].any():
            headers = np.concatenate([headers, header])
            text_parts.append(splitter_text)

    is_resolved = headers["anchor"] == _RESOLVED_MARKER
    counts = headers["count"][~is_resolved].astype(np.int64)
    offsets = counts_to_offsets(counts + splitters.window - 1)
    chunks = TextChunks(b"".join(text_parts), offsets, headers[~is_resolved])
    anchors = offsets[:-1] + chunks.headers["anchor"]
    repeated_runs = find_repeated_runs(
        SuffixRuns(chunks.data, splitters.window, offsets[:-1], counts, anchors)
    )
    repeated_headers = np.concatenate(
        [headers[is_resolved], chunks.describe(repeated_runs)]
    )
    return _runs_to_spans(repeated_headers, splitters.window)


def _batch_runs(parts: Iterable[SuffixRuns]) -> Iterator[SuffixRuns]:
    buffer, n_runs = [], 0
    for part in parts:
        buffer.append(part)
        n_runs += len(part)
        if n_runs >= _RUNS_PER_BATCH:
            yield SuffixRuns.joined(buffer)
            buffer, n_runs = [], 0
    if n_runs:
        yield SuffixRuns.joined(buffer)


def _partition_runs(
    runs: SuffixRuns, chunks: TextChunks, splitters: Splitters, depth: int
) -> Iterator[pa.RecordBatch]:
    """Assign runs to buckets, recursively splitting those that may cross a bucket boundary.

    Identical runs are deduplicated before sorting, so even many duplicates cause little skew.
    """
    run_sizes = get_max_run_sizes(splitters.window)
    runs, duplicates = runs.cut(run_sizes[depth]).split_copies()
    first, last = splitters.bucket_range(runs.sort_keys(run_sizes[: depth + 1]))
    needs_split = (first != last) & (depth + 1 < len(run_sizes))

    unsplit_headers = chunks.describe(runs[~needs_split])
    resolved_headers = chunks.describe(duplicates)
    resolved_headers["anchor"] = _RESOLVED_MARKER
    # A resolved run can go to any bucket; a run equal to a splitter can go to any in its range.
    n_candidates = np.append(
        (last - first + 1)[~needs_split], [len(splitters.keys) + 1] * len(duplicates)
    )
    headers = np.concatenate([unsplit_headers, resolved_headers])
    buckets = (splitmix64(headers["doc_key"]) % n_candidates.astype(np.uint64)).astype(
        np.int64
    )
    buckets[: len(unsplit_headers)] += first[~needs_split]
    yield _serialize_buckets(
        buckets, headers, runs[~needs_split].texts() + [b""] * len(duplicates)
    )

    runs_to_split = runs[needs_split]
    batch_size = _RUNS_PER_BATCH // run_sizes[1]
    for start in range(0, len(runs_to_split), batch_size):
        yield from _partition_runs(
            runs_to_split[start : start + batch_size], chunks, splitters, depth + 1
        )


def _serialize_buckets(
    buckets: np.ndarray, headers: np.ndarray, texts: list[bytes]
) -> pa.RecordBatch:
    order = np.argsort(buckets, kind="stable")
    buckets, headers, texts = (
        buckets[order],
        headers[order],
        [texts[i] for i in order.tolist()],
    )
    codec, records = pa.Codec(_CODEC), []
    for rows in iter_run_slices(buckets):
        content = b"".join([headers[rows].tobytes(), *texts[rows]])
        records.append(
            {
                "bucket": buckets[rows.start],
                "n_runs": rows.stop - rows.start,
                "n_bytes": len(content),
                "content": codec.compress(content, asbytes=True),
            }
        )
    types = {"bucket": pa.int32(), "n_runs": pa.int32(), "n_bytes": pa.int64()}
    return pa.RecordBatch.from_pylist(
        records, pa.schema(types | {"content": pa.binary()})
    )


def _runs_to_spans(headers: np.ndarray, window: int) -> pa.Table:
    """Merge each sequence of contiguous runs into one span."""
    headers = headers[np.lexsort([headers[name] for name in reversed(_ORIGIN_FIELDS)])]
    expected_next = headers.copy()
    expected_next["start"] += headers["count"]
    is_first, is_last = np.ones((2, len(headers)), bool)
    is_first[1:] = is_last[:-1] = (
        headers[_ORIGIN_FIELDS][1:] != expected_next[_ORIGIN_FIELDS][:-1]
    )
    origins = {name: headers[name][is_first] for name in _ORIGIN_FIELDS}
    return pa.table(origins | {"end": expected_next["start"][is_last] + (window - 1)})
