"""Brute-force reference implementations used to verify the library's results."""

from fractions import Fraction
from urllib.parse import unquote, urlsplit

import numpy as np

from tests.support import read_table


def squared_distances(points, centers) -> np.ndarray:
    return np.stack(
        [
            ((np.asarray(points, float) - center) ** 2).sum(axis=1)
            for center in np.asarray(centers)
        ],
        axis=1,
    )


def cost(points, centers) -> float:
    return squared_distances(points, centers).min(axis=1).sum()


def fit_kmeans_centers(points, k: int, num_inits: int = 10) -> np.ndarray:
    """Run Lloyd's algorithm from `num_inits` k-means++ initializations and return the lowest-cost centers."""
    points, rng, candidates = np.asarray(points, float), np.random.default_rng(7), []
    for _ in range(num_inits):
        centers = [rng.choice(points)]
        while (
            len(centers) < k
            and (
                min_sq_distances := squared_distances(points, centers).min(axis=1)
            ).any()
        ):
            centers.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        for _ in range(15):
            labels = squared_distances(points, centers).argmin(axis=1)
            centers = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        candidates.append(np.array(centers))
    return min(candidates, key=lambda centers: cost(points, centers))


def levels(hex_colors) -> np.ndarray:
    return np.array(
        [list(bytes.fromhex(color.removeprefix("#"))) for color in hex_colors]
    )


def centroid_accuracy(
    train_features, train_labels, test_features, test_labels
) -> float:
    classes = np.unique(train_labels)
    centroids = [
        np.asarray(train_features)[np.asarray(train_labels) == label].mean(axis=0)
        for label in classes
    ]
    return (
        classes[squared_distances(test_features, centroids).argmin(axis=1)]
        == np.asarray(test_labels)
    ).mean()


def fit_exact_polynomial(points: list[tuple[int, int]], degree: int):
    """Fit a least-squares polynomial in exact arithmetic, using a basis orthogonal on the points."""

    def evaluate(coefficients, x):
        return sum(
            coefficient * x**power for power, coefficient in enumerate(coefficients)
        )

    def project(values, basis_poly):
        basis_values = [evaluate(basis_poly, x) for x, _ in points]
        return (
            np.dot(values, basis_values)
            / np.dot(basis_values, basis_values)
            * basis_poly
        )

    basis = []
    for power in range(degree + 1):
        monomial = np.array([Fraction(power == i) for i in range(degree + 1)])
        basis.append(
            monomial
            - sum(
                project([x**power for x, _ in points], basis_poly)
                for basis_poly in basis
            )
        )
    fitted = sum(project([y for _, y in points], basis_poly) for basis_poly in basis)
    return lambda x: float(evaluate(fitted, x))


def make_fetcher(data_dir: str):
    """Build a function that returns the response body for a URL, or `None` if the fetch fails."""
    responses = {row["url"]: row for row in read_table(data_dir, "web_responses")}

    def fetch(url: str, redirects: int = 0) -> bytes | None:
        status = responses.get(url, {}).get("http_status")
        redirect_url = responses.get(url, {}).get("redirect_to")
        if (
            status in (301, 302, 303, 307, 308)
            and redirect_url is not None
            and redirects < 30
        ):
            return fetch(redirect_url, redirects + 1)
        return responses[url]["body_bytes"] if status == 200 else None

    return fetch


def file_name(url: str) -> str:
    return unquote(urlsplit(url).path.rpartition("/")[2])


def latest_verdicts(data_dir: str) -> dict[int, dict[int, str | None]]:
    """Return each user's latest verdict for each known photo, ordered by the time of that verdict."""
    known_photo_ids = {photo["photo_id"] for photo in read_table(data_dir, "photos")}
    verdicts_by_user = {}
    for row in sorted(
        read_table(data_dir, "photo_feedback"),
        key=lambda row: (row["rated_at"], row["feedback_id"]),
    ):
        if row["photo_id"] in known_photo_ids:
            verdicts_by_user.setdefault(row["user_id"], {}).pop(row["photo_id"], None)
            verdicts_by_user[row["user_id"]][row["photo_id"]] = row["verdict"]
    return verdicts_by_user


def photo_attributes(data_dir: str) -> dict[int, tuple[str, ...]]:
    def extract_attributes(photo: dict) -> tuple:
        return (
            (photo["colors"] or [None])[0],
            (photo["auto_tags"] or [None])[0],
            photo["size_class"],
            photo["orientation"],
        )

    return {
        photo["photo_id"]: tuple(
            "None" if value is None else value for value in extract_attributes(photo)
        )
        for photo in read_table(data_dir, "photos")
    }
