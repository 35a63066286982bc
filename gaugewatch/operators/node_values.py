"""Losslessly compress a forest's node values.

A random split value takes eight incompressible bytes. However, it is a seeded interpolation between
two training values, and a forest has few distinct training values. The dictionary-encoded bounds
and the RNG state are therefore stored instead.
"""

import zlib

import numpy as np

from gaugewatch.operators.isolation_trees import (
    LEAF,
    Forest,
    interpolate_split_values,
    replay_split_fractions,
)

# As a double this is NaN, which is never a node value. Payloads without this prefix are raw doubles.
_FORMAT_MARKER = b"bounds\xff\xff"
_HEAD_FIELDS, _FIELD_BYTES = 4, 16


def pack_values(forest: Forest) -> bytes:
    """Serialize a forest's node values in the format read by :func:`unpack_values`."""
    if forest.origin is None:
        return forest.value.astype("<f8").tobytes()
    (low, high), n_features, rng_state = forest.origin
    is_split = forest.feature != LEAF
    unique_bounds, codes = np.unique(
        np.append(low, high[is_split]), return_inverse=True
    )
    codes[len(low) :] -= codes[: len(low)][is_split]
    codes = codes.astype(_get_code_dtype(len(unique_bounds)))
    header_fields = (
        rng_state["state"],
        rng_state["inc"],
        n_features,
        len(unique_bounds),
    )
    header = b"".join(field.to_bytes(_FIELD_BYTES) for field in header_fields)
    byte_planes = codes.view(np.uint8).reshape(len(codes), -1).T
    compressor = zlib.compressobj(memLevel=5, strategy=zlib.Z_RLE)
    payload = compressor.compress(
        header + unique_bounds.astype("<f8").tobytes() + byte_planes.tobytes()
    )
    return _FORMAT_MARKER + payload + compressor.flush()


def unpack_values(packed: bytes, n_trees: int, feature: np.ndarray) -> np.ndarray:
    """Deserialize the node values, restoring them exactly."""
    if not packed.startswith(_FORMAT_MARKER):
        return np.frombuffer(packed, "<f8")
    payload = zlib.decompress(packed[len(_FORMAT_MARKER) :])
    header = np.frombuffer(payload, f"V{_FIELD_BYTES}", _HEAD_FIELDS)
    state, increment, n_features, n_bounds = map(int.from_bytes, header.tolist())
    unique_bounds = np.frombuffer(payload, "<f8", n_bounds, header.nbytes)
    code_dtype = _get_code_dtype(n_bounds)
    byte_planes = np.frombuffer(
        payload, np.uint8, offset=header.nbytes + unique_bounds.nbytes
    )
    codes = np.frombuffer(
        byte_planes.reshape(code_dtype.itemsize, -1).T.tobytes(), code_dtype
    )
    split_nodes = np.flatnonzero(feature != LEAF)
    value = unique_bounds[codes[: len(feature)]]
    high = unique_bounds[codes[split_nodes] + codes[len(feature) :]]
    fractions = replay_split_fractions(
        n_trees, feature, n_features, {"state": state, "inc": increment}
    )
    value[split_nodes] = interpolate_split_values(
        value[split_nodes], high, fractions[split_nodes]
    )
    return value


def _get_code_dtype(n_bounds: int) -> np.dtype:
    return np.min_scalar_type(n_bounds).newbyteorder("<")
