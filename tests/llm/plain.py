"""Brute-force reference implementations of the corpus operators, derived directly from their definitions."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, cycle

import numpy as np
import xxhash
from tokenizers import Tokenizer

from cohortloom.llm import recipe

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
START, END = " start", " end"


def ascii_lower(text):
    return text and text.translate(_LOWER)


def cased_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def words(text):
    return cased_words(ascii_lower(text))


class KneserNey:
    def __init__(self, texts, order):
        self.order = order
        self.unigrams = Counter(
            token for text in texts for token in [*words(text), END]
        )
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts[length] = [0, 0.5, 1, 1.5]
            if n[1] and n[2] and n[3] and n[4]:
                y = n[1] / (n[1] + 2 * n[2])
                estimated_discounts = [
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                ]
                if min(estimated_discounts) > 0:
                    self.discounts[length] = [0, *estimated_discounts]
            counts = Counter(ngram[1:] for ngram in counts)

    def ngrams(self, text):
        tokens = [*[START] * (self.order - 1), *words(text), END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram):
        backoff_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.unigrams) + 1)
        )
        next_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_counts:
            return backoff_prob
        count = next_counts.get(ngram[-1], 0)
        discount_mass = sum(
            discounts[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            next_counts.values()
        )

    def measure(self, text):
        counts = [self.unigrams[token] for token in [*words(text), END]]
        smoothed_total = self.unigrams.total() + 0.5 * (len(self.unigrams) + 1)
        unigram_score = math.fsum(
            math.log10((count + 0.5) / smoothed_total) for count in counts
        )
        score = math.fsum(
            n * math.log10(self.probability(ngram))
            for ngram, n in Counter(self.ngrams(text)).items()
        )
        return len(counts), sum(map(bool, counts)), unigram_score, score


def overlap(text, items, window):
    """Return the word count, matched word count, sorted item IDs, and start and end offsets of maximal matches."""

    def find_words(value):
        return list(
            re.finditer(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (value or "").translate(_LOWER)
            )
        )

    ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        item_tokens = [match[0] for match in find_words(item_text)]
        for i in range(max(len(item_tokens) - window + 1, bool(item_tokens))):
            ids_by_ngram[tuple(item_tokens[i : i + window])].add(item_id)
    matches = find_words(text)
    tokens = [match[0] for match in matches]
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, ids_by_ngram)):
        for i in range(len(tokens) - length + 1):
            if item_ids := ids_by_ngram.get(tuple(tokens[i : i + length])):
                matched_positions.update(range(i, i + length))
                matched_ids |= item_ids
    starts = [
        matches[i].start()
        for i in sorted(matched_positions)
        if i - 1 not in matched_positions
    ]
    ends = [
        matches[i].end()
        for i in sorted(matched_positions)
        if i + 1 not in matched_positions
    ]
    return (
        len(tokens),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        starts,
        ends,
    )


def simhash(text, shingle_size=4):
    tokens = words(text)
    shingles = [
        tokens[i : i + shingle_size]
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    ]
    hash_counts = Counter(
        xxhash.xxh64_intdigest(" ".join(shingle), seed=42) for shingle in shingles
    )
    bit_counts = [
        sum(count for value, count in hash_counts.items() if value >> bit & 1)
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))
    )


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def components(edges):
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = frozenset(
                {a, b, *component_by_node.get(a, ()), *component_by_node.get(b, ())}
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def find_pii_spans(text):
    """Return PII spans as (pii_type, start, end), sorted by start offset with ties in detector order."""

    def digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(number):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(reversed(number))
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    }
    if not re.search("[0-9@]", text or ""):
        return []
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def min_shard_capacity(sizes, n_shards):
    """Compute the minimum capacity for contiguous shards by dynamic programming over the last split point."""
    offsets = [sum(sizes[:count]) for count in range(len(sizes) + 1)]
    dp = offsets
    for _ in range(n_shards - 1):
        dp = [
            min(max(dp[cut], end - offsets[cut]) for cut in range(count + 1))
            for count, end in enumerate(offsets)
        ]
    return dp[-1]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def merkle_tree(nodes, fan_out):
    """Return the Merkle root and each input node's proof path as a list of (child_index, siblings)."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for path, (parent, child_index) in zip(
            paths, (divmod(pos, fan_out) for pos in positions), strict=True
        ):
            path.append(
                (
                    child_index,
                    groups[parent][:child_index] + groups[parent][child_index + 1 :],
                )
            )
        nodes, positions = [sha256("".join(group)) for group in groups], [
            pos // fan_out for pos in positions
        ]
    return nodes[0], paths


def merkle_proofs(rows, fan_out):
    """Yield a (key, leaf, subroot, root, path) inclusion proof for each (group, key, leaf) row."""
    groups = defaultdict(list)
    for group, *entry in sorted(rows, key=lambda row: (row[1] is None, row[1], row[2])):
        groups[group].append(entry)
    sorted_groups = [
        groups[key]
        for key in sorted(
            groups, key=lambda key: (key is not None, (key or "").encode())
        )
    ]
    subtrees = [
        merkle_tree([digest for _, digest in entries], fan_out)
        for entries in sorted_groups
    ]
    root, subroot_paths = merkle_tree([subroot for subroot, _ in subtrees], fan_out)
    for entries, (subroot, paths), subroot_path in zip(
        sorted_groups, subtrees, subroot_paths, strict=True
    ):
        for entry, path in zip(entries, paths, strict=True):
            yield *entry, subroot, root, path + subroot_path


def folded(digest, path):
    for child_index, siblings in path:
        digest = sha256(
            "".join([*siblings[:child_index], digest, *siblings[child_index:]])
        )
    return digest


def runs(tokens, min_words=24, min_repeats=3):
    """Return (start, length, period) for each periodic run by checking every period at every token."""
    ids = np.unique([token.encode().hex() for token in tokens], return_inverse=True)[1]
    periods_by_span = {}
    for period in range(1, len(ids) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(ids[period:] == ids[:-period], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, end in edges[
            edges[:, 1] - edges[:, 0] + period >= max(min_words, min_repeats * period)
        ].tolist():
            periods_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def without_runs(tokens, periodic_runs):
    dropped_positions = {
        i
        for start, length, period in periodic_runs
        for i in range(start + period, start + length)
    }
    return [token for i, token in enumerate(tokens) if i not in dropped_positions]


def run_summary(tokens):
    """Return the run count, the most repeated run, its exponent (x1000), and hashes of the runs and retained tokens."""
    periodic_runs = runs(tokens)
    top_run = min(
        periodic_runs,
        key=lambda run: (-Fraction(*run[1:]), run[0], run[2]),
        default=None,
    )
    serialized = "".join(
        f"{start},{length},{period}\n" for start, length, period in periodic_runs
    )
    top_run_stats = (
        (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    )
    return (
        len(periodic_runs),
        *top_run_stats,
        sha256(serialized),
        sha256(" ".join(without_runs(tokens, periodic_runs))),
    )


def mix_targets(sizes, weights, total_ratio, max_copies):
    """Allocate target sizes by weight, repeatedly capping sources at their limit and redistributing the excess."""
    source_weights = dict(
        zip(sorted(sizes, key=lambda source: (source is None, source)), cycle(weights))
    )
    capped = {}
    while True:
        budget, active = (
            total_ratio * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        targets = {
            source: budget
            * source_weights[source]
            / sum(map(source_weights.get, active))
            for source in active
        }
        newly_capped = {
            s: float(max_copies * sizes[s])
            for s in active
            if targets[s] > max_copies * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def pivotal_winners(entries, final_draws):
    """Return the keys selected by sequential pivotal sampling over [key, capacity, mass, random_draw] entries."""
    pivot, selected_keys = entries[0], []
    for candidate in entries[1:]:
        gain = min(pivot[1] - pivot[2], candidate[2])
        loss = min(pivot[2], candidate[1] - candidate[2])
        recipient, donor = (
            (pivot, candidate)
            if candidate[3] * (gain + loss) < loss
            else (candidate, pivot)
        )
        mass = recipient[2] + donor[2]
        if mass >= recipient[1]:
            selected_keys.append(recipient[0])
            pivot = [donor[0], donor[1], mass - recipient[1]]
        else:
            pivot = [recipient[0], recipient[1], mass]
    return selected_keys + [pivot[0]] * (final_draws[pivot[0]] * pivot[1] < pivot[2])


def token_digests(rows):
    tokenizer = Tokenizer.from_file(recipe.vocabulary().path)
    offset = 0
    for doc_id, text in sorted(rows):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        yield doc_id, offset, len(token_ids), zlib.crc32(token_ids.tobytes())
        offset += len(token_ids)
