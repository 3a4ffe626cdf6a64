"""Brute-force reference implementations used to verify the operators."""

import math
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, pairwise, product

import numpy as np
import regex
from tokenizers import Tokenizer

from lumenfold.llm.tokens import tokenizer_path

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def shingles(symbols, width: int) -> frozenset:
    return frozenset(
        tuple(symbols[i : i + width])
        for i in range(max(len(symbols) - width + 1, 1))
        if symbols
    )


def components(ids, edges) -> dict:
    """Map each id to the smallest id in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        min_root, max_root = sorted((find_root(left), find_root(right)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def jaccard_components(sets: dict) -> dict:
    """Find connected components at Jaccard similarity >= 0.8 by comparing all pairs of similarly sized sets."""

    def is_similar(left: frozenset, right: frozenset) -> bool:
        if not left or 5 * len(left) < 4 * len(right):
            return False
        overlap = len(left & right)
        return 5 * overlap >= 4 * (len(left) + len(right) - overlap)

    ids_by_size = sorted(sets, key=lambda set_id: len(sets[set_id]))
    return components(
        sets,
        (
            pair
            for pair in combinations(ids_by_size, 2)
            if is_similar(sets[pair[0]], sets[pair[1]])
        ),
    )


def near_duplicates(texts: dict, width: int) -> list[tuple]:
    shingle_sets = {
        doc_id: frozenset(map(hash, shingles(words(text), width)))
        for doc_id, text in texts.items()
    }
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in jaccard_components(shingle_sets).items()
    ]


def line_dedup(texts: dict) -> list[tuple]:
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    roots = jaccard_components(
        {
            (doc_id, i): frozenset(
                map(hash, shingles(line.strip(" \t\x0b\x0c\r").lower(), 5))
            )
            for doc_id, lines in lines_by_doc.items()
            for i, line in enumerate(lines)
        }
    )
    result = []
    for doc_id, lines in lines_by_doc.items():
        removed = [i for i in range(len(lines)) if roots[doc_id, i] != (doc_id, i)]
        result.append(
            (
                doc_id,
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                len(lines),
                removed,
            )
        )
    return result


def substring_dedup(texts: dict, window_size: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        is_duplicate = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                is_duplicate[start : start + window_size] = True
            seen.add(window)
        boundaries = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        spans = [{"start": start, "end": end} for start, end in boundaries]
        result.append(
            (
                doc_id,
                len(data),
                int(is_duplicate.sum()),
                spans,
                np.frombuffer(data, np.uint8)[~is_duplicate].tobytes(),
            )
        )
    return result


def embedding_classes(vectors: np.ndarray, labels, threshold: float) -> list[tuple]:
    """Cluster same-label embeddings by cosine similarity. Assumes valid vectors and uses row indices as ids."""
    unit_vectors = vectors.astype(float)
    labels = np.array(labels)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()), root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def tokens(text: str | None) -> list[str]:
    """Split text into words and append the end-of-sequence token, an empty string."""
    return [*words(text), ""]


def token_contexts(text: str | None, depth: int):
    """Yield each token with its contexts of 0 to `depth` preceding words, most recent word first."""
    padded = ["", *tokens(text)]
    for i in range(1, len(padded)):
        yield padded[i], [
            tuple(reversed(padded[i - size : i])) for size in range(min(depth, i) + 1)
        ]


def divergent_contexts(
    train_texts, depth: int, min_divergence: float, discount: float
) -> set[tuple]:
    next_token_counts = defaultdict(Counter)
    children = defaultdict(set)
    for text in train_texts:
        for token, contexts in token_contexts(text, depth):
            for context in contexts:
                next_token_counts[context][token] += 1
            for parent, child in zip(contexts, contexts[1:], strict=False):
                children[parent].add(child)
    num_tokens = next_token_counts[()].total()

    def prune_subtree(parent: tuple, backoff_probs: dict) -> tuple[float, set]:
        total_gain, retained = 0.0, {parent}
        for context in children[parent]:
            counts, total = (
                next_token_counts[context],
                next_token_counts[context].total(),
            )
            if total > 1:
                leave_one_out_probs = {
                    token: (
                        max(n - 1 - discount, 0)
                        + discount * (len(counts) - (n == 1)) * backoff_probs[token]
                    )
                    / (total - 1)
                    for token, n in counts.items()
                }
                gain, subtree = prune_subtree(context, leave_one_out_probs)
                gain += sum(
                    n * math.log(leave_one_out_probs[token] / backoff_probs[token])
                    for token, n in counts.items()
                )
                gain -= min_divergence * total + math.log1p(num_tokens) / 2
                if gain > 0:
                    total_gain += gain
                    retained |= subtree
        return total_gain, retained

    return prune_subtree(
        (),
        {
            token: n / (num_tokens + len(next_token_counts[()]))
            for token, n in next_token_counts[()].items()
        },
    )[1]


def suffix_tree_scores(
    train_texts, texts: dict, is_retained, depth: int, discount: float
) -> list[tuple]:
    next_token_counts = defaultdict(Counter)
    for text in train_texts:
        for token, contexts in token_contexts(text, depth):
            for context in filter(is_retained, contexts):
                next_token_counts[context][token] += 1
    totals = {context: counts.total() for context, counts in next_token_counts.items()}
    unigrams, result = next_token_counts[()], []
    for doc_id, text in texts.items():
        unigram_score = score = 0.0
        for token, contexts in token_contexts(text, depth):
            prob = (unigrams[token] + 1) / (totals[()] + len(unigrams) + 1)
            unigram_score += math.log10(prob)
            for context in filter(is_retained, contexts[1:]):
                token_counts = next_token_counts[context]
                prob = (
                    max(token_counts[token] - discount, 0)
                    + discount * len(token_counts) * prob
                ) / totals[context]
            score += math.log10(prob)
        num_in_vocab = sum(token in unigrams for token in tokens(text))
        result.append(
            (doc_id, len(tokens(text)), num_in_vocab, totals[()], unigram_score, score)
        )
    return result


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_bytes(text: str | None, eos_id: int, name: str) -> bytes:
    return np.array(
        [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id],
        "<u4",
    ).tobytes()


def bpe_merge(text: str, scores: dict) -> list[str]:
    """Apply BPE merges greedily by score, rescanning all adjacent pairs before each merge."""
    symbols = list(text)
    while pairs := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        _, i = min(pairs)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


def nearest_entry(point: list[int], codebook: list[list[int]]) -> tuple[int, int]:
    """Return the squared distance and index of the nearest codebook entry, breaking ties by lowest index."""
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, entry, strict=True)), i)
        for i, entry in enumerate(codebook)
    )


def product_quantize(
    vectors: dict, num_subspaces: int, codebook_size: int, num_iterations: int
) -> tuple[list, dict]:
    """Return the codebooks and each vector's code and quantization error.

    All vectors must have the same dimension, divisible by `num_subspaces`.
    """
    scaled_vectors = {
        vec_id: [math.floor(1024 * x) for x in vectors[vec_id]]
        for vec_id in sorted(vectors)
    }
    codebooks, assignments = [], []
    for subspace in range(num_subspaces):
        points = [
            vec[
                subspace
                * len(vec)
                // num_subspaces : (subspace + 1)
                * len(vec)
                // num_subspaces
            ]
            for vec in scaled_vectors.values()
        ]
        codebook = points[:codebook_size]
        for _ in range(num_iterations):
            clusters = defaultdict(list)
            for point in points:
                clusters[nearest_entry(point, codebook)[1]].append(point)
            for code, members in clusters.items():
                codebook[code] = [
                    sum(column) // len(members) for column in zip(*members, strict=True)
                ]
        codebooks.append(codebook)
        assignments.append([nearest_entry(point, codebook) for point in points])
    encoded = zip(scaled_vectors, zip(*assignments, strict=True), strict=True)
    return codebooks, {
        vec_id: (bytes(code for _, code in matches), sum(error for error, _ in matches))
        for vec_id, matches in encoded
    }


def source_audit(docs: list[tuple], min_doc_freq: int, top_terms: int) -> list[tuple]:
    """Compare term distributions across sources for `(text, lang, source)` rows, using dense vocabulary weights."""
    by_language = defaultdict(lambda: defaultdict(list))
    result = []
    for text, lang, source in docs:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
            (text or "").translate(_ASCII_LOWERCASE_TABLE),
        )
        by_language[lang or ""][source or ""].append(terms)

    def compute_weights(
        texts: list[list[str]], vocabulary: list[str]
    ) -> tuple[Counter, dict]:
        counts = Counter(term for terms in texts for term in terms)
        total = sum(counts[term] + 2 for term in vocabulary)
        return counts, {
            term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary
        }

    def compute_divergences(p: dict, q: dict) -> dict:
        return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

    for lang, sources in by_language.items():
        all_texts = [terms for texts in sources.values() for terms in texts]
        doc_freqs = Counter(term for terms in all_texts for term in set(terms))
        vocabulary = [
            term for term, count in doc_freqs.items() if count >= min_doc_freq
        ]
        _, baseline = compute_weights(all_texts, vocabulary)
        source_weights = {
            source: compute_weights(texts, vocabulary)
            for source, texts in sources.items()
        }
        for source, (counts, p) in source_weights.items():
            pairs = {
                other: sum(compute_divergences(p, q).values())
                for other, (_, q) in source_weights.items()
                if other != source
            }
            terms = {
                term: score
                for term, score in compute_divergences(p, baseline).items()
                if counts[term] and p[term] > baseline[term]
            }
            for section, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                result += [
                    (lang, source, section, *entry, rank)
                    for rank, entry in enumerate(ranked, 1)
                ]
    return result


def _splitmix64(value: int) -> int:
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * multiplier % 2**64
    return value ^ value >> 31


def language_probabilities(text: str, model) -> np.ndarray:
    """Hash every subword of every word, average their embeddings, and apply the calibrated softmax."""
    vectors = []
    for letters in filter(
        None, (regex.sub(r"[^\p{L}\p{M}]", "", word.lower()) for word in words(text))
    ):
        word_bytes = f"<{letters}>".encode()
        for start, size in product(range(len(word_bytes)), (2, 3, 4, 5)):
            if start + size <= len(word_bytes):
                subword_hash = word_bytes[start]
                for byte in word_bytes[start + 1 : start + size]:
                    subword_hash = _splitmix64(
                        (subword_hash * 0x9E3779B97F4A7C15 + byte) % 2**64
                    )
                vectors.append(
                    model.embeddings[(subword_hash >> 32) * len(model.embeddings) >> 32]
                )
    sharpness = (
        model.calibration.sharpness
        * len(vectors)
        / (len(vectors) + model.calibration.half_evidence)
    )
    logits = sharpness * np.mean(vectors, axis=0) @ model.weights
    return np.exp(logits - np.logaddexp.reduce(logits))


def template_match(
    text: list[str], item: list[str], slot_vocabs: list[list[str]]
) -> tuple | None:
    """Return `(matched_tokens, reparameterised, weak)` if the text matches the benchmark item, otherwise `None`.

    Assumes no window of the item consists mostly of template slots. `slot_vocabs` lists the numbers and the
    units; any other title-case word is a candidate name.
    """

    def encode_templates(raw_words: list[str]) -> set[tuple]:
        base_codes = [
            next((i for i in (0, 1) if word.lower() in slot_vocabs[i]), word.lower())
            for word in raw_words
        ]
        codes_with_names = (
            2 if word.istitle() and isinstance(code, str) else code
            for word, code in zip(raw_words, base_codes, strict=True)
        )
        return {tuple(base_codes), tuple(codes_with_names)}

    width = min(len(item), 8)
    matched_positions = set()
    is_reparameterised = False
    text_templates = encode_templates(text)
    for codes, offset in product(encode_templates(item), range(-len(item), len(text))):
        starts = range(max(-offset, 0), len(item) - width + 1)
        matched_windows = [
            range(pos, pos + width)
            for pos in starts
            if any(
                template[pos + offset :][:width] == codes[pos:][:width]
                for template in text_templates
            )
        ]
        pairs = {
            pos: (item[pos].lower(), text[pos + offset].lower())
            for window in matched_windows
            for pos in window
        }
        slots, names = (
            {pair for pos, pair in pairs.items() if codes[pos] in slot_types}
            for slot_types in ((0, 1, 2), (2,))
        )
        if len(slots) == len({old for old, _ in slots}) and len(names) == len(
            {new for _, new in names}
        ):
            matched_positions.update(pairs)
            is_reparameterised |= any(old != new for old, new in slots)
        else:
            matched_positions.update(
                *(
                    window
                    for window in matched_windows
                    if all(len(set(pairs[pos])) == 1 for pos in window)
                )
            )
    return (
        (len(matched_positions), is_reparameterised, len(item) < 6)
        if len(matched_positions) >= min(len(item), 13)
        else None
    )


def url_verdict(url: str, rules: list[tuple], default: str) -> tuple:
    """Return the URL's host, path, longest matching rule and verdict."""
    host, slash, rest = (
        url.partition("://")[2].partition("#")[0].partition("?")[0].partition("/")
    )
    host, path = host.translate(_ASCII_LOWERCASE_TABLE), slash + rest
    matching_rules = (
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    )
    _, verdict, rule = max(matching_rules, default=(0, default, None))
    return host, path, rule, verdict
