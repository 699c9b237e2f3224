"""Binary record format for one document's token ids. All numbers are little-endian.

    payload length (8 bytes) | checksum of the length (4) | payload | checksum of the payload (4)

The payload contains a one-byte presence flag for the document id, the id (8 bytes, signed) and the token
ids. Checksums are masked (rotated and offset) CRC-32s, because the plain CRC of data that ends in its own
CRC is a constant, which would defeat the checksums of the underlying storage.
"""

import struct
import zlib

_HEADER, _DOCUMENT, _FOOTER = "<QI", "<?q", "<I"
_HEADER_BYTES, _DOCUMENT_BYTES, _FOOTER_BYTES = map(
    struct.calcsize, (_HEADER, _DOCUMENT, _FOOTER)
)
# The standard offset for a masked CRC.
_MASK_OFFSET = 0xA282EAD8

OVERHEAD_BYTES = _HEADER_BYTES + _DOCUMENT_BYTES + _FOOTER_BYTES


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum validation."""


def masked_checksum(data: bytes) -> int:
    """Return the CRC-32 of `data`, rotated right by 15 bits and offset."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK_OFFSET) & 0xFFFFFFFF


def encode_record(doc_id: int | None, token_ids: bytes) -> bytes:
    """Serialise a document id and its packed token ids as a record."""
    payload = struct.pack(_DOCUMENT, doc_id is not None, doc_id or 0) + token_ids
    header = struct.pack(
        _HEADER, len(payload), masked_checksum(len(payload).to_bytes(8, "little"))
    )
    return header + payload + struct.pack(_FOOTER, masked_checksum(payload))


def decode_record(record: bytes) -> tuple[int | None, bytes]:
    """Validate a record's length and checksums, and return its document id and packed token ids."""
    if len(record) < OVERHEAD_BYTES:
        raise CorruptRecordError("The record is cut short.")
    payload = record[_HEADER_BYTES:-_FOOTER_BYTES]
    if struct.unpack_from(_HEADER, record) != (
        len(payload),
        masked_checksum(record[:8]),
    ):
        raise CorruptRecordError("The record's length is wrong.")
    if struct.unpack(_FOOTER, record[-_FOOTER_BYTES:]) != (masked_checksum(payload),):
        raise CorruptRecordError("The record's contents do not match their checksum.")
    has_id, doc_id = struct.unpack_from(_DOCUMENT, payload)
    return doc_id if has_id else None, payload[_DOCUMENT_BYTES:]
