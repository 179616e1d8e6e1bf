"""Per-image NumPy kernels: grey conversion, bilinear and cubic resizing,
flips and affine warps. Spark calls them on Arrow batches inside tasks."""

from __future__ import annotations

import math

import numpy as np

# ITU-R BT.601 luma weights for R, G and B.
LUMA = (0.299, 0.587, 0.114)


def to_grey(pixels: np.ndarray) -> np.ndarray:
    """(h, w, c) 8-bit samples to (h, w) grey; colour uses the luma weights, alpha is ignored."""
    c = pixels.shape[2]
    if c <= 2:
        return pixels[..., 0].astype(np.uint8)
    rgb = pixels[..., :3].astype(np.float64)
    grey = rgb[..., 0] * LUMA[0] + rgb[..., 1] * LUMA[1] + rgb[..., 2] * LUMA[2]
    return np.clip(np.floor(grey + 0.5), 0, 255).astype(np.uint8)


def bilinear_weights(src: int, dst: int) -> np.ndarray:
    """(dst, src) matrix: output i samples (i + 0.5) * src / dst - 0.5, clamped at the edges."""
    w = np.zeros((dst, src))
    pos = np.clip((np.arange(dst) + 0.5) * src / dst - 0.5, 0, src - 1)
    lo = np.floor(pos).astype(int)
    hi = np.minimum(lo + 1, src - 1)
    frac = pos - lo
    rows = np.arange(dst)
    np.add.at(w, (rows, lo), 1 - frac)
    np.add.at(w, (rows, hi), frac)
    return w


def resize_bilinear(grey: np.ndarray, height: int, width: int) -> np.ndarray:
    """Bilinear resize with half-pixel centres, rounded to 0..255."""
    h, w = grey.shape
    if (h, w) == (height, width):
        return grey.astype(np.uint8)
    out = bilinear_weights(h, height) @ grey.astype(np.float64) @ bilinear_weights(w, width).T
    return np.clip(np.floor(out + 0.5), 0, 255).astype(np.uint8)


def _cubic_bspline(t: np.ndarray) -> np.ndarray:
    t = np.abs(t)
    return np.where(t < 1, 2 / 3 - t ** 2 + t ** 3 / 2, np.where(t < 2, (2 - t) ** 3 / 6, 0.0))


def spline_prefilter(n: int) -> np.ndarray:
    """Matrix turning samples into cubic B-spline coefficients (mirror boundaries)."""
    basis = np.zeros((n, n))
    for i in range(n):
        for k in (-1, 0, 1):
            j = i + k
            j = -j if j < 0 else (2 * (n - 1) - j if j > n - 1 else j)
            basis[i, j] += _cubic_bspline(np.array(float(k)))
    return np.linalg.inv(basis)


def spline_weights(src: int, dst: int) -> np.ndarray:
    """(dst, src) matrix of cubic-spline interpolation at positions i * (src - 1) / (dst - 1)."""
    pos = np.arange(dst) * (src - 1) / max(dst - 1, 1)
    w = np.zeros((dst, src))
    base = np.floor(pos).astype(int)
    for k in range(-1, 3):
        j = base + k
        t = pos - j
        jm = np.where(j < 0, -j, np.where(j > src - 1, 2 * (src - 1) - j, j))
        np.add.at(w, (np.arange(dst), np.clip(jm, 0, src - 1)), _cubic_bspline(t))
    return w @ spline_prefilter(src)


def upscale_cubic(img: np.ndarray, factor: int) -> np.ndarray:
    """Cubic-spline enlargement by an integer factor (corner-aligned grid)."""
    h, w = img.shape
    out = spline_weights(h, h * factor) @ img.astype(np.float64) @ spline_weights(w, w * factor).T
    return np.clip(np.floor(out + 0.5), 0, 255).astype(np.uint8)


def flip_horizontal(img: np.ndarray) -> np.ndarray:
    return img[:, ::-1]


def affine_warp(img: np.ndarray, angle_deg: float, tx: float, ty: float, scale: float) -> np.ndarray:
    """Rotate by ``angle_deg``, scale and shift (in pixels) about the centre.

    Nearest-neighbour sampling of the inverse map, zero outside the image.
    """
    h, w = img.shape
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    a = math.radians(angle_deg)
    cos, sin = math.cos(a) / scale, math.sin(a) / scale
    yy, xx = np.mgrid[0:h, 0:w].astype(np.float64)
    dx, dy = xx - cx - tx, yy - cy - ty
    sx = cos * dx + sin * dy + cx
    sy = -sin * dx + cos * dy + cy
    xi, yi = np.floor(sx + 0.5).astype(int), np.floor(sy + 0.5).astype(int)
    inside = (xi >= 0) & (xi < w) & (yi >= 0) & (yi < h)
    out = np.zeros_like(img)
    out[inside] = img[yi[inside], xi[inside]]
    return out
