"""A synthetic single-layer attention classifier in ONNX format for tests.

The ``onnx`` package is not installed, so the required protobuf messages are encoded manually.
Field numbers follow the public ``onnx.proto`` schema.
"""

import numpy as np

_FLOAT, _INT64 = 1, 7
_INT_ATTRIBUTE, _INTS_ATTRIBUTE = 2, 7


def _encode_varint(value: int) -> bytes:
    low_bits = value & 0x7F
    remaining_bits = value >> 7
    return (
        bytes([low_bits | 0x80]) + _encode_varint(remaining_bits)
        if remaining_bits
        else bytes([low_bits])
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_node(
    output: str, op_type: str, *inputs: str, **attributes: int | list[int]
) -> bytes:
    def encode_attribute(name: str, value: int | list[int]) -> bytes:
        if isinstance(value, int):
            return _encode_message((1, name), (3, value), (20, _INT_ATTRIBUTE))
        return _encode_message(
            (1, name), *[(8, element) for element in value], (20, _INTS_ATTRIBUTE)
        )

    attribute_fields = [(5, encode_attribute(*item)) for item in attributes.items()]
    return _encode_message(
        *[(1, name) for name in inputs], (2, output), (4, op_type), *attribute_fields
    )


def _encode_tensor(name: str, values: np.ndarray) -> bytes:
    is_integer = values.dtype.kind == "i"
    raw_data = values.astype("<i8" if is_integer else "<f4").tobytes()
    dims = [(1, size) for size in values.shape]
    return _encode_message(
        *dims, (2, _INT64 if is_integer else _FLOAT), (8, name), (9, raw_data)
    )


def _encode_value_info(name: str, element_type: int, *shape: int | str) -> bytes:
    dims = [
        (1, _encode_message((1 if isinstance(size, int) else 2, size)))
        for size in shape
    ]
    return _encode_message(
        (1, name),
        (
            2,
            _encode_message(
                (1, _encode_message((1, element_type), (2, _encode_message(*dims))))
            ),
        ),
    )


def build_attention_classifier(
    embeddings: np.ndarray, bias: np.ndarray, sequence_length: int | str = "width"
) -> bytes:
    """Build a serialized ONNX attention classifier.

    The model embeds tokens, applies masked self-attention with a residual connection, and sum-pools
    the result into logits. ``embeddings`` has one row per token id and one column per label id.
    """
    initializers = {
        "embeddings": embeddings,
        "bias": bias,
        "one": np.array(1.0),
        "far": np.array(1e4),
        "damping": np.array(0.1),
        "middle_axis": np.array([1]),
    }
    nodes = [
        _encode_node("tokens", "Gather", "embeddings", "input_ids"),
        _encode_node("flat_mask", "Cast", "attention_mask", to=_FLOAT),
        _encode_node("mask", "Unsqueeze", "flat_mask", "middle_axis"),
        _encode_node("padding", "Sub", "mask", "one"),
        _encode_node("penalty", "Mul", "padding", "far"),
        _encode_node("projected", "Mul", "tokens", "damping"),
        _encode_node("keys", "Transpose", "projected", perm=[0, 2, 1]),
        _encode_node("affinity", "MatMul", "projected", "keys"),
        _encode_node("masked_affinity", "Add", "affinity", "penalty"),
        _encode_node("attention", "Softmax", "masked_affinity"),
        _encode_node("context", "MatMul", "attention", "projected"),
        _encode_node("hidden", "Add", "tokens", "context"),
        _encode_node("summed", "MatMul", "mask", "hidden"),
        _encode_node("pooled", "Squeeze", "summed", "middle_axis"),
        _encode_node("logits", "Add", "pooled", "bias"),
    ]
    graph = _encode_message(
        *[(1, node) for node in nodes],
        (2, "stand_in"),
        *[(5, _encode_tensor(*item)) for item in initializers.items()],
        (11, _encode_value_info("input_ids", _INT64, "rows", sequence_length)),
        (11, _encode_value_info("attention_mask", _INT64, "rows", sequence_length)),
        (12, _encode_value_info("logits", _FLOAT, "rows", len(bias))),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))
