"""Brute-force reference implementations for results that cannot be expressed in SQL."""

from collections import defaultdict


def group_into_sets(pairs):
    sets = defaultdict(set)
    for key, member in pairs:
        sets[key].add(member)
    return dict(sets)


def reference_connected_components(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return components


def reference_greedy_set_cover(site_items):
    """Run greedy set cover per group on (group, site, item) rows.

    Return rows of (group, step, site, newly covered count, remaining count).
    """
    steps = []
    for group, pairs in group_into_sets(
        (group, (site, item)) for group, site, item in site_items
    ).items():
        items_by_site, uncovered, step = (
            group_into_sets(pairs),
            {item for _, item in pairs},
            0,
        )
        while uncovered:
            gains = {
                site: len(items & uncovered)
                for site, items in sorted(items_by_site.items())
            }
            site = max(gains, key=gains.get)
            uncovered, step = uncovered - items_by_site[site], step + 1
            steps.append((group, step, site, gains[site], len(uncovered)))
    return sorted(steps)


def reference_pagerank(edges, reset_prob=0.15):
    """Compute each site's PageRank by power iteration over (site, dataset) edges."""
    datasets_by_site = group_into_sets(edges)
    sites_by_dataset = group_into_sets((dataset, site) for site, dataset in edges)
    ranks = {site: 1 / len(datasets_by_site) for site in datasets_by_site}
    for _ in range(200):
        dataset_ranks = {
            name: sum(
                ranks[site] / len(datasets_by_site[site])
                for site in sites_by_dataset[name]
            )
            for name in sites_by_dataset
        }
        ranks = {
            site: reset_prob / len(ranks)
            + (1 - reset_prob)
            * sum(dataset_ranks[name] / len(sites_by_dataset[name]) for name in names)
            for site, names in datasets_by_site.items()
        }
    return ranks


def jaccard(left, right):
    return len(left & right) / len(left | right)
