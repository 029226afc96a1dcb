"""NumPy kernels for pixels and tensors, run on executors over Arrow batches.

Images are uint8 row-major HWC; tensors are float64 CHW flattened row-major.
Every function works on one image or on a stack of equal-shaped tensors, so a
caller can group an Arrow batch by shape and process each group at once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def to_rgb(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """HWC uint8 image as 3-channel RGB: grey is repeated, alpha is dropped."""
    img = np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)
    if channels == 1:
        return np.repeat(img, 3, axis=2)
    if channels == 4:
        return img[:, :, :3]
    if channels == 3:
        return img
    raise ValueError(f"unsupported channel count {channels}")


def pad_edge(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """An axis shorter than its target gains the whole deficit on both sides, repeating the border."""
    h, w = img.shape[:2]
    ph = height - h if h < height else 0
    pw = width - w if w < width else 0
    if ph == 0 and pw == 0:
        return img
    return np.pad(img, ((ph, ph), (pw, pw), (0, 0)), mode="edge")


def crop(img: np.ndarray, top: int, left: int, height: int, width: int) -> np.ndarray:
    if top < 0 or left < 0 or top + height > img.shape[0] or left + width > img.shape[1]:
        raise ValueError(f"crop window {top},{left} {height}x{width} outside image {img.shape[:2]}")
    return img[top : top + height, left : left + width]


@lru_cache(maxsize=256)
def _resize_weights(n_in: int, n_out: int) -> np.ndarray:
    """(n_out, n_in) weights of antialiased bilinear sampling along one axis.

    With s = n_in / n_out, output i is centred at (i + 0.5) s; inputs within
    max(s, 1) of the centre are weighted by a triangle of that half-width and
    the weights are renormalized, which also handles the edges.
    """
    scale = n_in / n_out
    support = max(scale, 1.0)
    out = np.zeros((n_out, n_in), dtype=np.float64)
    for i in range(n_out):
        center = (i + 0.5) * scale
        lo = max(int(center - support + 0.5), 0)
        hi = min(int(center + support + 0.5), n_in)
        j = np.arange(lo, hi)
        wts = np.clip(1.0 - np.abs((j + 0.5 - center) / support), 0.0, None)
        total = wts.sum()
        if total > 0:
            out[i, lo:hi] = wts / total
    return out


def _round_u8(x: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(x + 0.5), 0, 255).astype(np.uint8)


def resize(img: np.ndarray, height: int, width: int) -> np.ndarray:
    """Antialiased bilinear resize, width first, each pass rounded to uint8."""
    h, w, c = img.shape
    wx = _resize_weights(w, width)
    wy = _resize_weights(h, height)
    horiz = _round_u8(np.matmul(img.astype(np.float64).transpose(0, 2, 1), wx.T).transpose(0, 2, 1))
    vert = wy @ horiz.astype(np.float64).reshape(h, width * c)
    return _round_u8(vert.reshape(height, width, c))


def hwc_to_chw_unit(img: np.ndarray) -> np.ndarray:
    """uint8 HWC -> float64 CHW in [0, 1], flattened."""
    return (img.transpose(2, 0, 1).astype(np.float64) / 255.0).ravel()


def chw_to_log_bytes(values: np.ndarray, c: int, h: int, w: int) -> bytes:
    """float CHW -> uint8 HWC RGB by floor(255 * clip(v, 0, 1)); one channel is repeated."""
    v = np.asarray(values, dtype=np.float64).reshape(c, h, w)
    if np.isnan(v).any():
        raise ValueError("image tensor holds a null or NaN value")
    u8 = np.floor(255.0 * np.clip(v, 0.0, 1.0)).astype(np.uint8)
    if c == 1:
        u8 = np.repeat(u8, 3, axis=0)
    elif c != 3:
        raise ValueError(f"cannot log a {c}-channel image as RGB")
    return u8.transpose(1, 2, 0).tobytes()


# Convolutions run channel-last (N, H, W, C), as few matrix products with long
# inner dimensions instead of many small ones. For inputs of few channels the
# k x k windows of every output pixel are copied into a matrix whose rows are
# (ky, kx, c) runs. For wider inputs only the windows along each image row are
# copied, (kx, c) runs: one product gives what an input row adds to all k output
# rows that it reaches, and shifted sums put these together. That copies k times
# less, and the products are nearly square, which suits processors better.
WIDE_CHANNELS = 16


# Bytes of the largest freed array whose memory reuse_freed_memory() keeps.
REUSED_BYTES = 31 << 20


def reuse_freed_memory() -> None:
    """Let the process keep the memory of freed arrays for the next ones.

    By default glibc returns the memory of large arrays to the system and asks
    for it again at each batch, which costs a quarter of a gradient's time. It
    keeps blocks up to the size of the largest one freed so far (32 MB at
    most), so freeing one unused array is enough. Elsewhere this does nothing.
    """
    np.empty(REUSED_BYTES, dtype=np.uint8)


def _pad_hw(x: np.ndarray, padding: int) -> np.ndarray:
    return np.pad(x, ((0, 0), (padding, padding), (padding, padding), (0, 0))) if padding else x


def _windows(xt: np.ndarray, k: int) -> tuple[np.ndarray, int, int]:
    """(N * Ho * Wo, k * k * C) matrix of all k x k windows of channel-last ``xt``."""
    n, hp, wp, c = xt.shape
    ho, wo = hp - k + 1, wp - k + 1
    win = sliding_window_view(xt, (k, k), axis=(1, 2)).transpose(0, 1, 2, 4, 5, 3)
    return win.reshape(n * ho * wo, k * k * c), ho, wo


def _row_windows(x: np.ndarray, k: int, padding: int) -> np.ndarray:
    """(N * H * Wo, k * C) matrix of all windows of k pixels along the rows of ``x``."""
    n, h, w, c = x.shape
    padded = np.zeros((n, h, w + 2 * padding, c), dtype=x.dtype)
    padded[:, :, padding : padding + w] = x
    win = sliding_window_view(padded, k, axis=2).transpose(0, 1, 2, 4, 3)
    return win.reshape(n * h * win.shape[2], k * c)


def _shifts(k: int, padding: int, n_in: int, n_out: int) -> list[tuple[int, slice, slice]]:
    """For each tap of a kernel axis, the inputs and the outputs that it connects."""
    out = []
    for tap in range(k):
        lo, hi = max(0, padding - tap), min(n_out, n_in + padding - tap)
        if lo < hi:
            out.append((tap, slice(lo + tap - padding, hi + tap - padding), slice(lo, hi)))
    return out


def conv2d_nhwc(x: np.ndarray, weight: np.ndarray, bias: np.ndarray, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Channel-last cross-correlation, stride 1, zero padding.

    x: (N, H, W, C); weight: (O, C, k, k). Returns the output (N, Ho, Wo, O)
    and the window matrix, which the backward pass reuses.
    """
    n, h, w, c = x.shape
    o, k = weight.shape[0], weight.shape[-1]
    if c < WIDE_CHANNELS:
        cols, ho, wo = _windows(_pad_hw(x, padding), k)
        out = cols @ weight.transpose(0, 2, 3, 1).reshape(o, -1).T.astype(cols.dtype, copy=False)
        out += bias.astype(cols.dtype, copy=False)
        return out.reshape(n, ho, wo, o), cols
    cols, ho, wo = _row_windows(x, k, padding), h + 2 * padding - k + 1, w + 2 * padding - k + 1
    by_row = weight.transpose(3, 1, 2, 0).reshape(k * c, k * o).astype(cols.dtype, copy=False)
    parts = (cols @ by_row).reshape(n, h, wo, k, o)
    out = np.empty((n, ho, wo, o), dtype=parts.dtype)
    out[:] = bias
    for ky, rows, reached in _shifts(k, padding, h, ho):
        out[:, reached] += parts[:, rows, :, ky]
    return out, cols


def conv2d_nhwc_backward(x_shape: tuple, weight: np.ndarray, cols: np.ndarray, dout: np.ndarray, padding: int, need_dx: bool = True):
    """Gradients (dx, dweight, dbias) of :func:`conv2d_nhwc`; ``dx`` is None when not needed."""
    o, c, k = weight.shape[0], weight.shape[1], weight.shape[-1]
    q = k - 1 - padding
    if need_dx and q < 0:
        raise ValueError(f"padding {padding} wider than kernel {k} - 1")
    d2 = dout.reshape(-1, o)
    dbias = np.ones(len(d2), dtype=d2.dtype) @ d2
    if c < WIDE_CHANNELS:
        dweight = (cols.T @ d2).reshape(k, k, c, o).transpose(3, 2, 0, 1)
        if not need_dx:
            return None, dweight, dbias
        flipped = np.ascontiguousarray(weight[:, :, ::-1, ::-1].transpose(2, 3, 0, 1)).reshape(k * k * o, c)
        dcols, _, _ = _windows(_pad_hw(dout, q), k)
        return (dcols @ flipped.astype(dcols.dtype, copy=False)).reshape(x_shape), dweight, dbias
    n, h, w, _ = x_shape
    ho, wo = dout.shape[1:3]
    # the gradients of the k output rows that each input row reaches, side by side
    reached = np.zeros((n, h, wo, k, o), dtype=dout.dtype)
    for ky, rows, out_rows in _shifts(k, padding, h, ho):
        reached[:, rows, :, ky] = dout[:, out_rows]
    reached = reached.reshape(n * h * wo, k * o)
    dweight = (reached.T @ cols).reshape(k, o, k, c).transpose(1, 3, 0, 2)
    if not need_dx:
        return None, dweight, dbias
    by_column = weight.transpose(2, 0, 3, 1).reshape(k * o, k * c).astype(dout.dtype, copy=False)
    parts = (reached @ by_column).reshape(n, h, wo, k, c)
    dx = np.zeros(x_shape, dtype=parts.dtype)
    for kx, columns, out_columns in _shifts(k, padding, w, wo):
        dx[:, :, columns] += parts[:, :, out_columns, kx]
    return dx, dweight, dbias


def _block_places(x: np.ndarray, k: int) -> list[np.ndarray]:
    """Views of the k * k places of all disjoint k x k blocks, row-major; odd edges are left out."""
    ho, wo = x.shape[1] // k, x.shape[2] // k
    return [x[:, i : ho * k : k, j : wo * k : k] for i in range(k) for j in range(k)]


def maxpool_nhwc(x: np.ndarray, k: int) -> np.ndarray:
    """Maximum of each disjoint k x k block per channel, channel-last; odd edges are dropped."""
    first, *others = _block_places(x, k)
    top = first.copy()
    for place in others:
        np.maximum(top, place, out=top)
    return top


def maxpool_nhwc_backward(x: np.ndarray, dout: np.ndarray, k: int, top: np.ndarray | None = None) -> np.ndarray:
    """Route each block's gradient to its first maximal input (row-major within the block).

    ``top`` is the result of :func:`maxpool_nhwc` when known.
    """
    top, dx = maxpool_nhwc(x, k) if top is None else top, np.zeros_like(x)
    left = np.ones(top.shape, dtype=bool)
    for place, routed in zip(_block_places(x, k), _block_places(dx, k)):
        hit = left & (place == top)
        np.multiply(dout, hit, out=routed, casting="same_kind")
        left ^= hit
    return dx


def _nhwc(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x.transpose(0, 2, 3, 1))


def _nchw(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x.transpose(0, 3, 1, 2))


def conv2d(x: np.ndarray, weight: np.ndarray, bias: np.ndarray, padding: int) -> np.ndarray:
    """Cross-correlation (no kernel flip), stride 1, zero padding.

    x: (N, C, H, W); weight: (O, C, k, k); returns (N, O, H + 2p - k + 1, W + 2p - k + 1).
    """
    return _nchw(conv2d_nhwc(_nhwc(x), weight, bias, padding)[0])


def maxpool(x: np.ndarray, k: int) -> np.ndarray:
    """Maximum of each disjoint k x k block per channel; odd edges are dropped."""
    n, c, h, w = x.shape
    ho, wo = h // k, w // k
    x = x[:, :, : ho * k, : wo * k].reshape(n, c, ho, k, wo, k)
    return x.max(axis=(3, 5))


def _conv_stack(x: np.ndarray, layers: dict) -> np.ndarray:
    """Three conv(k=5, p=2) + 2x2 max-pool pairs on NCHW input; returns the flat CHW features."""
    h = _nhwc(x)
    for i in range(3):
        h = maxpool_nhwc(conv2d_nhwc(h, layers[(i, "weight")], layers[(i, "bias")], 2)[0], 2)
    return _nchw(h).reshape(h.shape[0], -1)


def cnn_forward(x: np.ndarray, layers: dict) -> np.ndarray:
    """Three conv(k=5, p=2) + 2x2 max-pool pairs, flatten, two linear layers; no other activation."""
    return cnn_features(x, layers) @ layers[(4, "weight")].T + layers[(4, "bias")]


def cnn_features(x: np.ndarray, layers: dict) -> np.ndarray:
    """The 64 features after layer 3 (input to the last linear layer)."""
    return _conv_stack(x, layers) @ layers[(3, "weight")].T + layers[(3, "bias")]


def cnn_layers(flat: dict[tuple[int, str], np.ndarray]) -> dict:
    """Shape the flat parameter arrays of the three-conv, two-linear model."""
    out = {}
    in_ch = 3
    for i in range(3):
        b = flat[(i, "bias")]
        o = b.size
        out[(i, "weight")] = flat[(i, "weight")].reshape(o, in_ch, 5, 5)
        out[(i, "bias")] = b
        in_ch = o
    for i in (3, 4):
        b = flat[(i, "bias")]
        out[(i, "weight")] = flat[(i, "weight")].reshape(b.size, -1)
        out[(i, "bias")] = b
    return out


def conv2d_backward(x: np.ndarray, weight: np.ndarray, dout: np.ndarray, padding: int, need_dx: bool = True):
    """Gradients (dx, dweight, dbias) of :func:`conv2d` given the NCHW output gradient."""
    _, cols = conv2d_nhwc(_nhwc(x), weight, np.zeros(weight.shape[0]), padding)
    xt_shape = (x.shape[0], x.shape[2], x.shape[3], x.shape[1])
    dx, dweight, dbias = conv2d_nhwc_backward(xt_shape, weight, cols, _nhwc(dout), padding, need_dx)
    return (None if dx is None else _nchw(dx)), dweight, dbias


def maxpool_backward(x: np.ndarray, dout: np.ndarray, k: int) -> np.ndarray:
    """Route each block's gradient to its first maximal input."""
    return _nchw(maxpool_nhwc_backward(_nhwc(x), _nhwc(dout), k))


def softmax_xent(logits: np.ndarray, labels: np.ndarray):
    """Mean cross-entropy of raw logits and its gradient with respect to the logits."""
    z = logits - logits.max(axis=1, keepdims=True)
    p = np.exp(z)
    p /= p.sum(axis=1, keepdims=True)
    n = logits.shape[0]
    loss = float(-np.log(p[np.arange(n), labels]).mean())
    p[np.arange(n), labels] -= 1.0
    return loss, p / n


def cnn_loss_and_grads(x: np.ndarray, labels: np.ndarray, layers: dict):
    """Mean cross-entropy of the CNN on one batch and the gradient of every parameter.

    Computes in the dtype of ``x`` (float32 input trains in single precision,
    as the original model does); gradients come back in that dtype.
    """
    dt = x.dtype
    p = {key: np.asarray(v, dtype=dt) for key, v in layers.items()}
    h = _nhwc(x)
    saved = []
    for i in range(3):
        z, cols = conv2d_nhwc(h, p[(i, "weight")], p[(i, "bias")], 2)
        top = maxpool_nhwc(z, 2)
        saved.append((h.shape, cols, z, top))
        h = top
    pooled_shape = h.shape
    flat = _nchw(h).reshape(h.shape[0], -1)
    h3 = flat @ p[(3, "weight")].T + p[(3, "bias")]
    logits = h3 @ p[(4, "weight")].T + p[(4, "bias")]
    loss, dlogits = softmax_xent(logits, labels)
    grads = {(4, "weight"): dlogits.T @ h3, (4, "bias"): dlogits.sum(axis=0)}
    dh3 = dlogits @ p[(4, "weight")]
    grads[(3, "weight")] = dh3.T @ flat
    grads[(3, "bias")] = dh3.sum(axis=0)
    n, hh, ww, cc = pooled_shape
    dh = _nhwc((dh3 @ p[(3, "weight")]).reshape(n, cc, hh, ww))
    for i in (2, 1, 0):
        shape, cols, z, top = saved[i]
        dz = maxpool_nhwc_backward(z, dh, 2, top)
        dh, grads[(i, "weight")], grads[(i, "bias")] = conv2d_nhwc_backward(shape, p[(i, "weight")], cols, dz, 2, need_dx=i > 0)
    return loss, grads


def softmax_loss_and_grads(x: np.ndarray, labels: np.ndarray, layers: dict):
    """Mean cross-entropy of logits = x W^T + b and its gradients."""
    w, b = layers[(0, "weight")], layers[(0, "bias")]
    loss, dlogits = softmax_xent(x @ w.T + b, labels)
    return loss, {(0, "weight"): dlogits.T @ x, (0, "bias"): dlogits.sum(axis=0)}
