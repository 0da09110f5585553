"""Order-dependent rules for one session or visit, fed with its rows in time order."""

from __future__ import annotations

from collections import deque

# Peak rules per group: (score threshold, samples in a row, mean window s, cooldown s).
PEAK_RULES = {
    "frustration": (50.0, 4, 4.0, 10.0),
    "surprise": (60.0, 3, 2.0, 5.0),
    "happiness": (60.0, 5, 5.0, 15.0),
}
PEAK_GROUPS = list(PEAK_RULES)
# The recogniser keeps this many latest samples per session for its window means.
HISTORY = 100
US = 1_000_000


class PeakDetector:
    """Emotion peaks of one customer session.

    For each sample (in time order) and each group: a score at or above the threshold grows
    the group's streak, anything else resets it. A long enough streak fires the group when
    its cooldown since the last firing has passed (the first firing is never blocked); firing
    resets the streak. The reported intensity is the mean group score over the window,
    among the session's ``HISTORY`` latest samples.
    """

    def __init__(self):
        self.streak = {g: 0 for g in PEAK_GROUPS}
        self.last_fire = {g: None for g in PEAK_GROUPS}
        self.history = deque(maxlen=HISTORY)

    def step(self, t_us: int, scores: tuple[float, float, float]) -> list[tuple[str, float]]:
        """Feed one sample; return (group, window mean) for every group that fires."""
        self.history.append((t_us, *scores))
        fired = []
        for i, group in enumerate(PEAK_GROUPS):
            threshold, need, window, cooldown = PEAK_RULES[group]
            self.streak[group] = self.streak[group] + 1 if scores[i] >= threshold else 0
            last = self.last_fire[group]
            if self.streak[group] >= need and (last is None or t_us - last >= cooldown * US):
                lo = t_us - int(window * US)
                inside = [h[1 + i] for h in self.history if h[0] >= lo]
                fired.append((group, sum(inside) / len(inside)))
                self.streak[group] = 0
                self.last_fire[group] = t_us
        return fired


class Debouncer:
    """Reported identity sightings of one camera visit, and their confirmations.

    A token is reported when it differs from the last reported token or more than ``gap``
    has passed since that report. Two reports in a row of the same token are a confirmation.
    """

    def __init__(self, gap_us: int):
        self.gap_us = gap_us
        self.last_token = self.last_us = None

    def step(self, t_us: int, token: str) -> tuple[bool, bool]:
        """Feed one usable token; return (reported, confirmed)."""
        if (self.last_token is not None and token == self.last_token
                and t_us - self.last_us <= self.gap_us):
            return False, False
        confirmed = self.last_token == token
        self.last_token, self.last_us = token, t_us
        return True, confirmed
