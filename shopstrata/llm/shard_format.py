"""Binary file format for a token shard. All numbers are little-endian.

=============  ====================================================================================================
token ids      The concatenated token ids of all documents, as 16- or 32-bit integers. They start at byte 0, so a
               trainer can memory-map them directly.
boundaries     Elias-Fano encoded start offset of each document in tokens, plus the end offset of the last one.
document ids   Elias-Fano encoded ascending document ids, relative to the first. Documents with a null id come last.
footer         The first document id, the sizes of the two encoded sections, the bytes per token id and the magic
               bytes ``EFTK0001``.
=============  ====================================================================================================
"""

from __future__ import annotations

import struct
from bisect import bisect_left, bisect_right
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from shopstrata.errors import MissingInputError
from shopstrata.llm.arrays import to_list_array, lengths_to_offsets
from shopstrata.llm.elias_fano import EliasFano

MAGIC_BYTES = b"EFTK0001"
_FOOTER = struct.Struct("<qIIB8s")


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        path
        if path.startswith("/")
        else quote(path.replace("s3a:", "s3:", 1), safe=":/@")
    )


class ShardWriter:
    """Streams documents to a new shard file. Documents must be appended in ascending id order."""

    def __init__(self, path: str, id_bytes: int):
        file_system, fs_path = _resolve_filesystem(path)
        file_system.create_dir(fs_path.rpartition("/")[0])
        self._file = file_system.open_output_stream(fs_path, compression=None)
        self._id_bytes = id_bytes
        self._doc_ids: list[np.ndarray] = []
        self._lengths: list[np.ndarray] = []
        self.n_documents = self.n_tokens = 0

    def append(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        self._file.write(token_ids.astype(f"<u{self._id_bytes}"))
        self._doc_ids.append(doc_ids.drop_null().to_numpy().copy())
        self._lengths.append(lengths)
        self.n_documents += len(lengths)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        doc_ids = np.concatenate(self._doc_ids)
        first_id = int(doc_ids[0]) if len(doc_ids) else 0
        boundaries = EliasFano.encode(
            lengths_to_offsets(np.concatenate(self._lengths))
        ).to_bytes()
        encoded_doc_ids = EliasFano.encode(
            (doc_ids - first_id).view(np.uint64)
        ).to_bytes()
        self._file.write(
            boundaries
            + encoded_doc_ids
            + _FOOTER.pack(
                first_id,
                len(boundaries),
                len(encoded_doc_ids),
                self._id_bytes,
                MAGIC_BYTES,
            )
        )
        self._file.close()


class ShardReader:
    """Provides random access to a shard's documents by zero-based index. Does not require Spark."""

    def __init__(self, path: str):
        file_system, fs_path = _resolve_filesystem(path)
        self._file = file_system.open_input_file(fs_path)
        footer_offset = self._file.size() - _FOOTER.size
        footer = (
            self._file.read_at(_FOOTER.size, footer_offset)
            if footer_offset > 0
            else b""
        )
        if not footer.endswith(MAGIC_BYTES):
            raise MissingInputError(f"{path} is not a complete shard of token ids.")
        self._first_id, boundaries_size, doc_ids_size, self._id_bytes, _ = (
            _FOOTER.unpack(footer)
        )
        index_data = self._file.read_at(
            boundaries_size + doc_ids_size,
            footer_offset - boundaries_size - doc_ids_size,
        )
        self.boundaries = EliasFano.from_bytes(index_data[:boundaries_size])
        self._names = EliasFano.from_bytes(index_data[boundaries_size:])

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __enter__(self) -> ShardReader:
        return self

    def __exit__(self, *exc_info) -> None:
        self._file.close()

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        relative_ids = self._names.select(
            min(start, len(self._names)), min(stop, len(self._names))
        )
        null_ids = pa.nulls(stop - start - len(relative_ids), pa.int64())
        return pa.concat_arrays(
            [pa.array(relative_ids.view(np.int64) + self._first_id), null_ids]
        )

    def token_ids(self, start: int, stop: int) -> pa.ListArray:
        offsets = self.boundaries.select(start, stop + 1).astype(np.int64)
        start_byte, end_byte = (
            int(offset) * self._id_bytes for offset in offsets[[0, -1]]
        )
        return to_list_array(
            np.frombuffer(
                self._file.read_at(end_byte - start_byte, start_byte),
                f"<u{self._id_bytes}",
            ),
            np.diff(offsets),
        )

    def find(self, doc_id: int) -> range:
        """Return the indices of the documents with this id."""
        relative_id = doc_id - self._first_id
        return range(
            bisect_left(self._names, relative_id),
            bisect_right(self._names, relative_id),
        )

    def document_at(self, token_offset: int) -> int:
        """Return the index of the document containing the token at this offset in the shard."""
        return bisect_right(self.boundaries, token_offset) - 1
