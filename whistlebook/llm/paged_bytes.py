"""Paged random access to files and decompressed gzip members that are too large to fit in memory."""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable

GZIP_WBITS = zlib.MAX_WBITS | 16
PAGE_BYTES = 2 << 20

_MAX_CACHED_PAGES = 3
_INFLATE_STEP, _CAREFUL_STEPS = 1 << 14, (128, 1)

# Upper bound on the match length of any search pattern.
_MAX_MATCH_BYTES = 16


class PagedBytes:
    """A sequence of `size` bytes backed by a small LRU page cache. `load_page` returns a page by its index."""

    def __init__(self, size: int, load_page: Callable[[int], bytes]) -> None:
        self.size, self._load = size, load_page
        self._held: dict[int, bytes] = {}

    @classmethod
    def of(cls, data: bytes | memoryview) -> PagedBytes:
        """Wrap an in-memory buffer."""
        return cls(
            len(data),
            lambda page_index: bytes(
                data[page_index * PAGE_BYTES : (page_index + 1) * PAGE_BYTES]
            ),
        )

    def read(self, start: int, stop: int) -> bytes:
        """Return the bytes in `[start, stop)`, clamped to the end of the data."""
        chunks, stop = [], min(stop, self.size)
        while start < stop:
            page_index, offset = divmod(start, PAGE_BYTES)
            chunks.append(self._page(page_index)[offset : offset + stop - start])
            start += PAGE_BYTES - offset
        return b"".join(chunks)

    def has(self, expected: bytes, start: int) -> bool:
        """Return whether `expected` occurs at offset `start`."""
        return self.read(start, start + len(expected)) == expected

    def find(self, pattern: re.Pattern[bytes], start: int) -> int:
        """Return the offset of the first match of a short pattern at or after `start`, or `size` if there is none."""
        while start < self.size:
            page_index, offset = divmod(start, PAGE_BYTES)
            if match := pattern.search(self._page(page_index), offset):
                return start - offset + match.start()
            next_page_start = start - offset + PAGE_BYTES
            overlap_start = max(start, next_page_start - _MAX_MATCH_BYTES)
            if match := pattern.search(
                self.read(overlap_start, next_page_start + _MAX_MATCH_BYTES)
            ):
                return overlap_start + match.start()
            start = next_page_start
        return self.size

    def _page(self, page_index: int) -> bytes:
        page = self._held[page_index] = self._held.pop(page_index, None) or self._load(
            page_index
        )
        if len(self._held) > _MAX_CACHED_PAGES:
            del self._held[next(iter(self._held))]
        return page


class GzipMember:
    """The gzip member at offset `start`, read no further than `stop`.

    `end` is the offset reached, `fault` is the error, if any, and `content` is the output up to any corruption.

    The checksum is in the trailer, so the member is decompressed once to validate it. The decompressor state is
    checkpointed at each page, and pages are later decompressed on demand from their checkpoints.
    """

    def __init__(self, data: PagedBytes, start: int, stop: int) -> None:
        pages = _PageDecompressor(data, stop)
        inflater = zlib.decompressobj(GZIP_WBITS)
        self.end, self.fault = start, None
        while not (self.fault or inflater.eof):
            pages.marks.append((inflater.copy(), self.end))
            page, self.end, self.fault = pages.inflate(inflater, self.end)
        for chunk_size in _CAREFUL_STEPS if self.fault else ():
            pages.damage, pages.careful_step = self.end, chunk_size
            page, self.end, _ = pages.inflate_again(-1)
        size = (len(pages.marks) - 1) * PAGE_BYTES + len(page)
        self.content = (
            PagedBytes.of(page)
            if len(pages.marks) == 1
            else PagedBytes(size, pages.load)
        )


class _PageDecompressor:
    """Decompresses one gzip member page by page.

    A chunk that fails produces no output, so smaller chunks are read from the `damage` offset onwards.
    """

    def __init__(self, data: PagedBytes, stop: int) -> None:
        self._data, self._stop = data, stop
        self.marks = []
        self.damage = stop
        self.careful_step = 1

    def load(self, page_index: int) -> bytes:
        return self.inflate_again(page_index)[0]

    def inflate_again(self, page_index: int) -> tuple[bytes, int, str | None]:
        inflater, position = self.marks[page_index]
        return self.inflate(inflater.copy(), position)

    def inflate(self, inflater, position: int) -> tuple[bytes, int, str | None]:
        """Return the next decompressed page, the new input position, and the error that truncated the page, if any."""
        outputs, remaining = [], PAGE_BYTES
        while remaining and not inflater.eof:
            chunk_end = position + (
                min(_INFLATE_STEP, max(self.damage - position, 0)) or self.careful_step
            )
            chunk = self._data.read(position, min(chunk_end, self._stop))
            try:
                outputs.append(inflater.decompress(chunk, remaining))
            except zlib.error:
                return b"".join(outputs), position, "corrupt gzip member"
            if not (chunk or outputs[-1]):
                return b"".join(outputs), position, "truncated gzip member"
            position += len(chunk) - len(
                inflater.unused_data if inflater.eof else inflater.unconsumed_tail
            )
            remaining -= len(outputs[-1])
        return b"".join(outputs), position, None
