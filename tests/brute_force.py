"""Pure Python reference implementations for results that SQL cannot express."""

from collections import defaultdict
from itertools import permutations
from statistics import fmean


def build_adjacency(memberships):
    """Map each node in the (node, group) pairs to all nodes that share a group with it."""
    groups = defaultdict(set)
    adjacency = defaultdict(set)
    for node, group in memberships:
        groups[group].add(node)
    for members in groups.values():
        for node in members:
            adjacency[node] |= members
    return dict(adjacency)


def compute_distances(adjacency, source):
    distances, frontier, depth = {}, {source}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier = {
            neighbor for node in frontier for neighbor in adjacency.get(node, ())
        } - distances.keys()
        depth += 1
    return distances


def find_connected_components(adjacency):
    reachable = {node: compute_distances(adjacency, node) for node in adjacency}
    return sorted(
        (node, min(component), len(component)) for node, component in reachable.items()
    )


def find_nearest_sources(adjacency, sources):
    """Return (node, distance, nearest source) for each node, breaking ties by lowest source."""
    candidates = defaultdict(list)
    for source in sources:
        for node, distance in compute_distances(adjacency, source).items():
            candidates[node].append((distance, source))
    return sorted(
        (node, *min(candidates[node], default=(None, None))) for node in adjacency
    )


def resolve_driver_identities(drivers, fact_counts):
    """Map each driver ID to its canonical ID, given (ID, name, birth date) rows and fact counts by ID."""

    def normalize(text):
        return "".join(text.split()).lower()

    def pick_most_frequent(ids):
        return min(ids, key=lambda id_: (-fact_counts[id_], id_))

    match_keys = {
        id_: (
            (normalize(name), birth_date)
            if birth_date and len(name.split()) > 1
            else id_
        )
        for id_, name, birth_date in drivers
    }
    canonical_ids = {
        id_: pick_most_frequent(
            o for o in match_keys if match_keys[o] == match_keys[id_]
        )
        for id_ in match_keys
    }
    for id_ in fact_counts.keys() - match_keys.keys():
        variants = [
            o
            for o in {*fact_counts, *match_keys}
            if o == id_ or normalize(o) == normalize(id_) != ""
        ]
        candidates = {
            canonical_ids[other] for other in variants if other in match_keys
        } or {pick_most_frequent(variants)}
        canonical_ids[id_] = candidates.pop() if len(candidates) == 1 else id_
    return canonical_ids


def compute_ratings(facts):
    """Return the teammate head-to-head count and Elo rating for each season and driver.

    Each fact is a (season, round, team, driver, position, ...) tuple.
    """
    lineups = defaultdict(lambda: defaultdict(list))
    for season, round_number, team, driver, position, *_ in facts:
        if position is not None:
            lineups[season][round_number, team].append((driver, position))

    ratings, history = defaultdict(lambda: 1500.0), {}
    for season in sorted(lineups):
        residuals_by_driver = defaultdict(list)
        for teammates in lineups[season].values():
            for (driver, driver_position), (
                opponent,
                opponent_position,
            ) in permutations(teammates, 2):
                if driver_position != opponent_position:
                    expected = 1 / (
                        1 + 10 ** ((ratings[opponent] - ratings[driver]) / 400)
                    )
                    residuals_by_driver[driver].append(
                        (driver_position < opponent_position) - expected
                    )
        for driver, residuals in residuals_by_driver.items():
            ratings[driver] += 200 * fmean(residuals)
            history[season, driver] = (len(residuals), ratings[driver])
    return history
