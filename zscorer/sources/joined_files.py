"""Many files joined into one by many tasks at a time, on a disk that all executors mount."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession

BLOCK_BYTES = 64 * 1024 * 1024
_COPY_BYTES = 1024 * 1024
_TURNS = 8


def blocks_of(sizes: Sequence[int], block_bytes: int) -> list[list[tuple[int, int, int, int]]]:
    """How files of the given ``sizes``, one after another, fill the blocks of one file.

    Each block is a list of pieces: the file's number, the piece's start in
    that file, its place in the joined file, and its length.
    """
    blocks = [[] for _ in range(-(-sum(sizes) // block_bytes))]
    begin = 0
    for number, size in enumerate(sizes):
        at, end = begin, begin + size
        while at < end:
            length = min(end, (at // block_bytes + 1) * block_bytes) - at
            blocks[at // block_bytes].append((number, at - begin, at, length))
            at += length
        begin = end
    return blocks


def join_files(
    spark: SparkSession, files: Sequence[tuple[str, int]], target: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[str]:
    """Write the new file ``target`` as the contents of ``files``, pairs of path and size, in their order.

    Each task fills one block of ``target``, whatever the sizes of the files.
    A task that is run again writes the same bytes to the same place. The
    blocks are filled in a few turns. Gives each file's path when nothing more
    is read from it: a caller who made the files can delete them as they are
    joined, so that the disk never holds everything twice.
    """
    open(target, "xb").close()
    blocks = blocks_of([size for _, size in files], block_bytes)
    copy_bytes = _COPY_BYTES

    # Defined here so that executors need not have this package.
    def fill(block: list[tuple[str, int, int, int]]) -> None:
        with open(target, "r+b") as out:
            for path, start, place, length in block:
                out.seek(place)
                with open(path, "rb") as source:
                    source.seek(start)
                    while length:
                        data = source.read(min(length, copy_bytes))
                        if not data:
                            raise EOFError(f"{path} is shorter than when it was listed")
                        out.write(data)
                        length -= len(data)

    turn = max(spark.sparkContext.defaultParallelism, -(-len(blocks) // _TURNS))
    given = 0
    for first in range(0, len(blocks), turn):
        now = [[(files[number][0], *piece) for number, *piece in block] for block in blocks[first : first + turn]]
        spark.sparkContext.parallelize(now, len(now)).foreach(fill)
        following = blocks[first + turn][0][0] if first + turn < len(blocks) else len(files)
        yield from (path for path, _ in files[given:following])
        given = following
