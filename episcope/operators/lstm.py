"""A small two-layer LSTM regressor in NumPy (Hochreiter and Schmidhuber, 1997).

Architecture: LSTM(h) -> LSTM(h) -> dropout -> dense(32, ReLU) -> dense(1),
trained with Adam on mean squared error, mini-batches, early stopping on a
validation set with the best weights restored.  It runs inside one Spark
task per series, so it has to be light: one series is a few hundred
sequences of 12 steps.
"""

from __future__ import annotations

import json

import numpy as np


def _sigmoid(x):
    # Same function as 1 / (1 + exp(-x)), overflow-free without clipping.
    return 0.5 * (1.0 + np.tanh(0.5 * x))


class LstmRegressor:
    def __init__(self, n_features: int, hidden: int = 64, dense: int = 32,
                 dropout: float = 0.2, seed: int = 42):
        self.n_features, self.hidden, self.dense, self.dropout = n_features, hidden, dense, dropout
        rng = np.random.default_rng(seed)
        self.rng = rng

        def glorot(fan_in, fan_out):
            lim = np.sqrt(6.0 / (fan_in + fan_out))
            return rng.uniform(-lim, lim, (fan_in, fan_out))

        h = hidden
        self.params = {
            "W1": glorot(n_features + h, 4 * h), "b1": np.zeros(4 * h),
            "W2": glorot(2 * h, 4 * h), "b2": np.zeros(4 * h),
            "Wd": glorot(h, dense), "bd": np.zeros(dense),
            "Wo": glorot(dense, 1), "bo": np.zeros(1),
        }
        # Forget-gate bias of one, as is customary for LSTMs.
        self.params["b1"][h:2 * h] = 1.0
        self.params["b2"][h:2 * h] = 1.0

    # ------------------------------------------------------------ forward / backward
    # Layers run one after the other over the whole sequence: the input
    # projection of every step and the weight gradients are single matrix
    # products over all steps; only the recurrent products are per step.
    def _layer_forward(self, X, W, b):
        n, steps, d = X.shape
        h = self.hidden
        Wh = W[d:]
        zx = (X.reshape(n * steps, d) @ W[:d] + b).reshape(n, steps, 4 * h)
        H, C = np.empty((n, steps, h)), np.empty((n, steps, h))
        A, TC = np.empty((n, steps, 4 * h)), np.empty((n, steps, h))
        hp, cp = np.zeros((n, h)), np.zeros((n, h))
        for t in range(steps):
            z = zx[:, t] + hp @ Wh
            a = A[:, t]
            a[:, :3 * h] = _sigmoid(z[:, :3 * h])
            a[:, 3 * h:] = np.tanh(z[:, 3 * h:])
            cp = a[:, h:2 * h] * cp + a[:, :h] * a[:, 3 * h:]
            tc = np.tanh(cp)
            hp = a[:, 2 * h:3 * h] * tc
            H[:, t], C[:, t], TC[:, t] = hp, cp, tc
        return H, (X, H, C, A, TC)

    def _layer_backward(self, dH, cache, W):
        X, H, C, A, TC = cache
        n, steps, d = X.shape
        h = self.hidden
        WhT = W[d:].T
        dZ = np.empty((n, steps, 4 * h))
        dh_next, dc_next = np.zeros((n, h)), np.zeros((n, h))
        for t in reversed(range(steps)):
            a = A[:, t]
            i, f, o, g = a[:, :h], a[:, h:2 * h], a[:, 2 * h:3 * h], a[:, 3 * h:]
            tc = TC[:, t]
            dh = dH[:, t] + dh_next
            dc = dc_next + dh * o * (1 - tc ** 2)
            c_prev = C[:, t - 1] if t > 0 else np.zeros((n, h))
            dz = dZ[:, t]
            dz[:, :h] = dc * g * i * (1 - i)
            dz[:, h:2 * h] = dc * c_prev * f * (1 - f)
            dz[:, 2 * h:3 * h] = dh * tc * o * (1 - o)
            dz[:, 3 * h:] = dc * i * (1 - g ** 2)
            dh_next = dz @ WhT
            dc_next = dc * f
        h_prev = np.concatenate([np.zeros((n, 1, h)), H[:, :-1]], axis=1)
        dz2 = dZ.reshape(n * steps, 4 * h)
        dW = np.concatenate([X.reshape(n * steps, d).T @ dz2,
                             h_prev.reshape(n * steps, h).T @ dz2], axis=0)
        dX = (dz2 @ W[:d].T).reshape(n, steps, d)
        return dX, dW, dz2.sum(axis=0)

    def forward(self, X, train: bool = False):
        p = self.params
        H1, cache1 = self._layer_forward(np.asarray(X, dtype=float), p["W1"], p["b1"])
        H2, cache2 = self._layer_forward(H1, p["W2"], p["b2"])
        h2 = H2[:, -1]
        mask = None
        hd = h2
        if train and self.dropout > 0:
            mask = (self.rng.random(h2.shape) >= self.dropout) / (1.0 - self.dropout)
            hd = h2 * mask
        a = hd @ p["Wd"] + p["bd"]
        r = np.maximum(a, 0)
        y = (r @ p["Wo"] + p["bo"])[:, 0]
        return y, (cache1, cache2, mask, hd, a, r)

    def gradients(self, X, y):
        p = self.params
        pred, (cache1, cache2, mask, hd, a, r) = self.forward(X, train=True)
        n = len(y)
        dy = (2.0 / n) * (pred - y)[:, None]
        g = {"Wo": r.T @ dy, "bo": dy.sum(axis=0)}
        dr = dy @ p["Wo"].T
        da = dr * (a > 0)
        g["Wd"], g["bd"] = hd.T @ da, da.sum(axis=0)
        dh2 = da @ p["Wd"].T
        if mask is not None:
            dh2 = dh2 * mask
        dH2 = np.zeros(cache2[1].shape)
        dH2[:, -1] = dh2
        dH1, g["W2"], g["b2"] = self._layer_backward(dH2, cache2, p["W2"])
        _, g["W1"], g["b1"] = self._layer_backward(dH1, cache1, p["W1"])
        return float(np.mean((pred - y) ** 2)), g

    def predict(self, X):
        if len(X) == 0:
            return np.zeros(0)
        return self.forward(X, train=False)[0]

    # ------------------------------------------------------------ training
    def _flat(self):
        """Pack parameters into one vector (with views) so Adam updates in a few calls."""
        names = list(self.params)
        sizes = [self.params[k].size for k in names]
        flat = np.concatenate([self.params[k].ravel() for k in names])
        views, pos = {}, 0
        for k, n in zip(names, sizes):
            views[k] = flat[pos:pos + n].reshape(self.params[k].shape)
            pos += n
        self.params = views
        return flat, names

    def fit(self, X, y, X_val=None, y_val=None, epochs: int = 250, batch: int = 16,
            patience: int = 20, lr: float = 1e-3):
        flat, names = self._flat()
        m, v = np.zeros_like(flat), np.zeros_like(flat)
        b1, b2, eps, step = 0.9, 0.999, 1e-7, 0
        best, best_flat, waited = np.inf, None, 0
        has_val = X_val is not None and len(X_val) > 0
        for _ in range(epochs):
            order = self.rng.permutation(len(X))
            for lo in range(0, len(X), batch):
                idx = order[lo:lo + batch]
                _, g = self.gradients(X[idx], y[idx])
                grad = np.concatenate([g[k].ravel() for k in names])
                step += 1
                m *= b1
                m += (1 - b1) * grad
                v *= b2
                v += (1 - b2) * grad * grad
                flat -= (lr / (1 - b1 ** step)) * m / (np.sqrt(v / (1 - b2 ** step)) + eps)
            monitor = (np.mean((self.predict(X_val) - y_val) ** 2) if has_val
                       else np.mean((self.predict(X) - y) ** 2))
            if monitor < best - 1e-12:
                best, waited, best_flat = monitor, 0, flat.copy()
            else:
                waited += 1
                if waited >= patience:
                    break
        if best_flat is not None:
            flat[:] = best_flat
        return self

    def to_json(self) -> str:
        return json.dumps({"config": [self.n_features, self.hidden, self.dense, self.dropout],
                           "params": {k: v.tolist() for k, v in self.params.items()}})

    @classmethod
    def from_json(cls, text: str) -> "LstmRegressor":
        blob = json.loads(text)
        n, h, d, drop = blob["config"]
        model = cls(n, h, d, drop)
        model.params = {k: np.array(v, dtype=float) for k, v in blob["params"].items()}
        return model
