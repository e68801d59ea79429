"""Convert feeds between dictionaries and protobuf bytes without using the protobuf runtime."""

_EVENT = {1: ("delay", int), 2: ("time", int)}
_STOP = {
    1: ("stop_sequence", int),
    2: ("arrival", _EVENT),
    3: ("departure", _EVENT),
    4: ("stop_id", str),
}
_TRIP = {1: ("trip_id", str), 5: ("route_id", str)}
_TRIP_UPDATE = {
    1: ("trip", _TRIP),
    2: ("stop_time_update", [_STOP]),
    4: ("timestamp", int),
}
_ENTITY = {
    1: ("id", str),
    3: ("trip_update", _TRIP_UPDATE),
    4: ("vehicle", {}),
    5: ("alert", {}),
}
_HEADER = {1: ("gtfs_realtime_version", str), 3: ("timestamp", int)}
_FEED = {1: ("header", _HEADER), 2: ("entity", [_ENTITY])}


def encode(message: dict, schema: dict = _FEED) -> bytes:
    """Serialize a message to protobuf wire format, skipping fields that are missing or None."""
    encoded = b""
    for field_number, (name, field_type) in schema.items():
        value = message.get(name)
        if isinstance(field_type, list):
            encoded += b"".join(
                encode_length_delimited(field_number, encode(item or {}, field_type[0]))
                for item in value or []
            )
        elif value is not None and field_type is int:
            encoded += _encode_varint(field_number << 3) + _encode_varint(value % 2**64)
        elif value is not None:
            encoded += encode_length_delimited(
                field_number,
                value.encode() if field_type is str else encode(value, field_type),
            )
    return encoded


def encode_length_delimited(field_number: int, payload: bytes) -> bytes:
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def decode(content: bytes) -> dict | None:
    """Decode a feed's populated fields, or return None if the wire format is invalid."""
    try:
        return _decode(content, _FEED)
    except (IndexError, KeyError):
        return None


def _decode(content: bytes, schema: dict) -> dict:
    message, offset = {}, 0
    while offset < len(content):
        tag, offset = _read_varint(content, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(content, offset)
        else:
            size, offset = (
                _read_varint(content, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = content[offset : offset + size]
            offset = offset + size
        if offset > len(content) or tag >> 3 == 0:
            raise IndexError(offset)
        name, field_type = schema.get(tag >> 3, (None, None))
        if name is None or tag & 7 != (0 if field_type is int else 2):
            continue
        if isinstance(field_type, list):
            message.setdefault(name, []).append(_decode(value, field_type[0]))
        elif field_type is int:
            message[name] = value - 2**64 * (value >= 2**63)
        else:
            message[name] = (
                value.decode() if field_type is str else _decode(value, field_type)
            )
    return message


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _read_varint(content: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (content[offset] & 127) << shift
        shift, offset = shift + 7, offset + 1
        if content[offset - 1] < 128:
            return value, offset
