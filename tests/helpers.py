import datetime as dt


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol * max(1.0, abs(b))
