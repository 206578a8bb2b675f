"""Brute-force reference implementations of the queries in plain Python. Each is named after the query it verifies."""

import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime
from functools import cached_property
from itertools import combinations, groupby, pairwise
from types import SimpleNamespace
from xml.etree import ElementTree

import duckdb
import pyarrow.parquet as pq

from collabgraph.operators.search import STATISTICS_CATEGORIES
from tests.samples import TABLES


class ReferenceData:
    """The tables of a data directory loaded as lists of rows, plus derived data shared by several queries."""

    def __init__(self, folder: str):
        self.folder = folder
        for name in TABLES:
            setattr(
                self,
                name,
                [
                    SimpleNamespace(**row)
                    for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
                ],
            )
        self.id_of = {author.name: author.id for author in self.authors}
        self.name_of = {author.id: author.name for author in self.authors}
        self.ids = {
            *self.name_of,
            *(vertex for edge in self.collabs for vertex in (edge.src, edge.dest)),
        }
        self.neighbours = build_adjacency(
            (edge.src, edge.dest) for edge in self.collabs
        )
        self._trees = {}

    @cached_property
    def catalogue(self):
        papers = deduplicate_papers(sorted(self.papers, key=lambda paper: paper.seq))
        return [
            SimpleNamespace(**vars(paper), names=drop_nulls(paper.authors))
            for paper in papers
        ]

    @cached_property
    def pages(self):
        return sorted(map(read_page, self.feed_pages), key=lambda page: page.page_id)

    @cached_property
    def pages_of(self):
        return group_by(self.pages, lambda page: page.harvest_id)

    @cached_property
    def entries(self):
        return [entry for page in self.pages for entry in page.entries]

    @cached_property
    def edges_between(self):
        return group_by(self.collabs, lambda edge: frozenset((edge.src, edge.dest)))

    @cached_property
    def islands(self):
        return islands(self.neighbours, self.ids)

    @cached_property
    def sources(self):
        return {request.source_id for request in self.id_requests} & self.ids

    @cached_property
    def by_name(self):
        """Return (request id, source id, target id, depth limit) for each request by name."""
        return [
            (
                r.request_id,
                self.id_of.get(r.source_name),
                self.id_of.get(r.target_name),
                get_depth_limit(r, 3),
            )
            for r in self.name_requests
        ]

    @cached_property
    def by_id(self):
        return [
            (r.request_id, r.source_id, r.target_id, get_depth_limit(r, 10))
            for r in self.id_requests
        ]

    def sql(self, query: str):
        with duckdb.connect() as conn:
            for name in TABLES:
                conn.execute(
                    f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
                )
            return conn.sql(query).to_arrow_table()

    def tree(self, source):
        if source not in self._trees:
            self._trees[source] = lexicographic_shortest_paths(self.neighbours, source)
        return self._trees[source]

    def answer(self, source, target, limit):
        """Return (status, distance, path) for a shortest-path request."""
        if source not in self.ids or target not in self.ids:
            return "unknown_author", None, None
        return answer(self.tree(source), target, limit)

    def found(self, requests):
        return [
            (request_id, path)
            for request_id, *params in requests
            if (path := self.answer(*params)[2])
        ]


def drop_nulls(values):
    return [value for value in values or [] if value is not None]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def deduplicate_papers(rows):
    return [
        group[0]
        for paper_id, group in group_by(rows, lambda row: row.paper_id).items()
        if paper_id is not None
    ]


def get_depth_limit(request, default):
    return default if request.depth_max is None else request.depth_max


def build_adjacency(cliques):
    neighbours = {}
    for clique in cliques:
        for u, v in combinations(set(clique), 2):
            neighbours.setdefault(u, set()).add(v)
            neighbours.setdefault(v, set()).add(u)
    return neighbours


def bfs_distances(neighbours, *sources, limit=None, without=None):
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for vertex in queue:
        for neighbour in (
            neighbours.get(vertex, ()) if distances[vertex] != limit else ()
        ):
            if neighbour not in distances and neighbour != without:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
    return distances


def bounded_distance(neighbours, source, target, limit):
    return (
        None
        if source is None or limit < 0
        else bfs_distances(neighbours, source, limit=limit).get(target)
    )


def lexicographic_shortest_paths(neighbours, source):
    paths, queue = {source: [source]}, [source]
    for vertex in queue:
        for neighbour in sorted(neighbours.get(vertex, ())):
            if neighbour not in paths:
                paths[neighbour] = [*paths[vertex], neighbour]
                queue.append(neighbour)
    return paths


def answer(tree, target, limit):
    if target in tree and len(tree[target]) - 1 <= limit:
        return "found", len(tree[target]) - 1, tree[target]
    return (
        (
            "depth_limit"
            if any(len(path) - 1 == limit for path in tree.values())
            else "unreachable"
        ),
        None,
        None,
    )


def count_shortest_paths(neighbours, source):
    distances = bfs_distances(neighbours, source)
    counts = Counter({source: 1})
    for vertex, distance in distances.items():
        for neighbour in neighbours.get(vertex, ()):
            if distances[neighbour] == distance + 1:
                counts[neighbour] += counts[vertex]
    return distances, counts


def islands(neighbours, vertices, without=None):
    components, visited = [], set()
    for vertex in vertices:
        if vertex not in visited:
            components.append(set(bfs_distances(neighbours, vertex, without=without)))
            visited |= components[-1]
    return components


def as_text(path):
    return path and ">".join(map(str, path))


def assign_author_ids(papers):
    return {
        name: index
        for index, name in enumerate(
            dict.fromkeys(n for paper in papers for n in paper.names)
        )
    }


def read_page(row):
    page = SimpleNamespace(
        **vars(row), reason=None, updated=None, total=None, entries=[]
    )
    try:
        root = ElementTree.fromstring(row.body or "")
    except ElementTree.ParseError:
        page.reason = "malformed" if (row.body or "").strip() else "no_body"
        return page
    if root.tag.rpartition("}")[2] != "feed":
        page.reason = "not_a_feed"
        return page
    page.updated, page.total = _parse_tag(
        root, "updated", datetime.fromisoformat
    ), _parse_tag(root, "totalResults", int)
    for offset, entry in enumerate(root.findall("{*}entry")):
        page.entries.append(
            SimpleNamespace(
                page=page,
                seq=row.start_index + offset,
                paper_id=_parse_tag(
                    entry, "id", lambda url: url.rpartition("/abs/")[2]
                ),
                title=_parse_tag(entry, "title"),
                summary=_parse_tag(entry, "summary"),
                published=_parse_tag(entry, "published", datetime.fromisoformat),
                names=drop_nulls(
                    [
                        _parse_tag(author, "name")
                        for author in entry.findall("{*}author")
                    ]
                ),
                categories=[
                    term
                    for tag in entry.findall("{*}category")
                    if (term := tag.get("term", "").strip())
                ],
            )
        )
    return page


def _parse_tag(element, tag, parse=str):
    text = element.findtext("{*}" + tag, "").strip()
    try:
        return parse(text) if text else None
    except ValueError:
        return None


def _expected_entry_count(data, harvest):
    total = next(
        (
            page.total
            for page in data.pages_of[harvest.harvest_id]
            if page.total is not None
        ),
        None,
    )
    return (
        total
        if total is None or harvest.requested < 0
        else min(total, harvest.requested)
    )


def feed_entries(data):
    for e in data.entries:
        list_fields = "|".join(e.names), "|".join(e.categories)
        yield e.page.page_id, e.seq, e.page.harvest_id, e.paper_id, e.title, e.summary, e.published, *list_fields


def feed_page_stats(data):
    return [
        (p.page_id, p.harvest_id, p.start_index, p.updated, p.total, len(p.entries))
        for p in data.pages
        if not p.reason
    ]


def feed_quarantine(data):
    return [
        (page.page_id, page.harvest_id, page.start_index, page.reason)
        for page in data.pages
        if page.reason
    ]


def harvest_progress(data):
    for harvest in data.harvests:
        n_expected = _expected_entry_count(data, harvest)
        entries = []
        for page in sorted(
            data.pages_of[harvest.harvest_id], key=lambda page: page.start_index
        ):
            entries += page.entries
            n_papers = len(deduplicate_papers(entries))
            n_missing = None if n_expected is None else max(n_expected - n_papers, 0)
            yield page.page_id, page.harvest_id, len(page.entries), len(
                entries
            ), n_papers, n_expected, n_missing


def harvest_gaps(data):
    for harvest in data.harvests:
        n_expected = _expected_entry_count(data, harvest)
        if n_expected is None:
            yield harvest.harvest_id, 0, None
        covered = {
            entry.seq
            for page in data.pages_of[harvest.harvest_id]
            for entry in page.entries
        }
        for is_covered, run in groupby(range(n_expected or 0), covered.__contains__):
            if not is_covered:
                yield harvest.harvest_id, next(run), 1 + len(list(run))


def harvest_order_drift(data):
    for (harvest_id, paper_id), entries in group_by(
        data.entries, lambda e: (e.page.harvest_id, e.paper_id)
    ).items():
        positions = {entry.seq for entry in entries}
        if paper_id is not None and len(positions) > 1:
            yield harvest_id, paper_id, min(positions), max(positions), len(
                {entry.page.page_id for entry in entries}
            )


def papers_of_harvest(data, harvest):
    entries = [
        entry for page in data.pages_of[harvest.harvest_id] for entry in page.entries
    ]
    return deduplicate_papers(sorted(entries, key=lambda entry: entry.seq))[
        : None if harvest.requested < 0 else harvest.requested
    ]


def harvest_graph(data):
    for harvest in data.harvests:
        papers = papers_of_harvest(data, harvest)
        label = f"{harvest.search_query.replace(':', '')}-total{len(papers)}"
        n_edges = sum(len(list(combinations(paper.names, 2))) for paper in papers)
        yield harvest.harvest_id, label, len(papers), len(
            assign_author_ids(papers)
        ), n_edges


def harvest_distance(data):
    for harvest in data.harvests:
        papers = papers_of_harvest(data, harvest)
        ids = assign_author_ids(papers)
        names, neighbours = list(ids), build_adjacency(
            [ids[name] for name in paper.names] for paper in papers
        )
        for request in (
            r
            for r in data.name_requests
            if r.source_name in ids and r.target_name in ids
        ):
            tree = lexicographic_shortest_paths(neighbours, ids[request.source_name])
            _, distance, path = answer(
                tree, ids[request.target_name], get_depth_limit(request, 3)
            )
            path_names = path and "|".join(names[vertex] for vertex in path)
            yield harvest.harvest_id, request.request_id, distance, as_text(
                path
            ), path_names


def first_page_graph(data):
    for harvest_id, pages in data.pages_of.items():
        papers = deduplicate_papers(
            max(
                (page.entries for page in pages if page.start_index == 0),
                key=len,
                default=[],
            )
        )
        ids = assign_author_ids(papers)
        for paper in papers:
            for name_1, name_2 in combinations(paper.names, 2):
                yield harvest_id, ids[name_1], ids[
                    name_2
                ], name_1, name_2, paper.paper_id, paper.title


def feed_archive_graph(data):
    papers = deduplicate_papers(data.entries)
    paper_counts = Counter(name for paper in papers for name in set(paper.names))
    degrees = Counter(
        endpoint
        for paper in papers
        for pair in combinations(paper.names, 2)
        for endpoint in enumerate(pair)
    )
    return [
        (name, author_id, paper_counts[name], degrees[0, name], degrees[1, name])
        for name, author_id in assign_author_ids(papers).items()
    ]


def papers_upsert(data):
    stored = {paper.paper_id: paper for paper in data.catalogue}
    incoming = {
        e.paper_id: e
        for e in sorted(data.entries, key=lambda e: e.page.fetched_at)
        if e.paper_id is not None
    }
    for paper_id, paper in (stored | incoming).items():
        action = (
            "kept"
            if paper_id not in incoming
            else "replaced" if paper_id in stored else "inserted"
        )
        yield paper_id, action, paper.title, "|".join(paper.names)


def stream_harvest_progress(data):
    for harvest_id, pages in group_by(data.pages, lambda page: page.harvest_id).items():
        pages = sorted(pages, key=lambda page: page.fetched_at)
        sizes = [len(page.entries) for page in pages if not page.reason]
        total = [None, *drop_nulls([page.total for page in pages])][-1]
        yield harvest_id, len(pages), len(pages) - len(sizes), sizes.count(0), sum(
            sizes
        ), total, pages[-1].fetched_at


def ingested_edges(data):
    for paper in deduplicate_papers(data.entries):
        for (position_1, name_1), (position_2, name_2) in combinations(
            enumerate(paper.names), 2
        ):
            yield paper.paper_id, position_1, position_2, name_1, name_2, paper.title


def _has_phrase(text, phrase):
    tokens = (
        re.findall(r"[^\W_]+", text.lower())
        if text and phrase[0] in text.lower()
        else []
    )
    return any(
        tokens[start : start + len(phrase)] == phrase for start in range(len(tokens))
    )


def _term_matches(term, paper):
    field, _, value = term.partition(":")
    phrase = re.findall(r"[^\W_]+", value.replace("%22", "").lower())
    if term == "all" or not phrase:
        return term == "all"
    if field == "cat":
        return value in drop_nulls(paper.categories)
    texts = {
        "ti": [paper.title],
        "all": [paper.title, paper.summary],
        "au": drop_nulls(paper.authors),
    }
    return any(_has_phrase(text, phrase) for text in texts.get(field, []))


def matches(query, papers):
    parts = ["OR", *re.split(r"\+(AND|OR|ANDNOT)\+", query or "")]
    for paper in papers:
        is_match = False
        for operator, term in zip(parts[::2], parts[1::2]):
            has_term = _term_matches(term, paper)
            is_match = {
                "OR": is_match or has_term,
                "AND": is_match and has_term,
                "ANDNOT": is_match and not has_term,
            }[operator]
        if is_match:
            yield paper


def search_totals(data):
    return [
        (search.search_id, len(list(matches(search.search_query, data.catalogue))))
        for search in data.searches
    ]


def search_listing(data):
    for search in data.searches:
        start = max(search.start_index or 0, 0)
        size = (
            10
            if search.max_results is None or search.max_results < 0
            else min(search.max_results, 2000)
        )
        for position, paper in list(
            enumerate(matches(search.search_query, data.catalogue))
        )[start : start + size]:
            yield search.search_id, position, paper.paper_id, paper.title, "|".join(
                paper.names
            ), paper.published


def stream_search_alerts(data):
    papers = [paper for paper in data.papers if paper.paper_id is not None]
    return {
        (search.search_id, hit.paper_id)
        for search in data.searches
        for hit in matches(search.search_query, papers)
    }


def distance_by_name(data):
    for request_id, source, target, limit in data.by_name:
        status, distance, path = data.answer(source, target, limit)
        yield request_id, source, target, status, distance, as_text(path)


def distance_by_id(data):
    for request_id, *params in data.by_id:
        status, distance, path = data.answer(*params)
        yield request_id, status, distance, as_text(path)


def stream_distance_answers(data):
    return [
        (request_id, *data.answer(*params)[:2]) for request_id, *params in data.by_name
    ]


def named_path(data):
    return [
        (request_id, step, vertex, data.name_of.get(vertex))
        for request_id, path in data.found(data.by_name)
        for step, vertex in enumerate(path)
    ]


def shortest_path(data):
    return [
        (request_id, *step)
        for request_id, path in data.found(data.by_id)
        for step in enumerate(path)
    ]


def path_evidence(data):
    for request_id, path in data.found(data.by_name):
        for hop, endpoints in enumerate(pairwise(path), 1):
            for edge in data.edges_between[frozenset(endpoints)]:
                yield request_id, hop, data.name_of.get(edge.src), data.name_of.get(
                    edge.dest
                ), edge.title, edge.paper_id


def bfs_tree(data):
    for source in data.sources:
        for vertex, path in data.tree(source).items():
            if len(path) <= 4:
                yield source, vertex, len(path) - 1, [None, *path][-2], as_text(path)


def all_shortest_path_links(data):
    for request_id, path in data.found(data.by_name):
        (src_dist, src_counts), (dest_dist, dest_counts) = (
            count_shortest_paths(data.neighbours, endpoint)
            for endpoint in (path[0], path[-1])
        )
        for u in (
            vertex
            for vertex in src_dist
            if src_dist[vertex] + dest_dist[vertex] == len(path) - 1
        ):
            for v in data.neighbours.get(u, ()):
                if dest_dist[v] == dest_dist[u] - 1:
                    yield request_id, u, v, src_dist[v], src_counts[u] * dest_counts[v]


def distance_small_teams(data):
    edge_groups = group_by(data.collabs, lambda edge: edge.paper_id).values()
    small_groups = (
        edges
        for edges in edge_groups
        if len({v for edge in edges for v in (edge.src, edge.dest)}) <= 10
    )
    subgraph = build_adjacency(
        (edge.src, edge.dest) for edges in small_groups for edge in edges
    )
    return [
        (request_id, data.answer(*params)[1], bounded_distance(subgraph, *params))
        for request_id, *params in data.by_name
    ]


def distance_added_category(data):
    def compute_distances(categories):
        author_lists = [
            paper.names
            for paper in data.catalogue
            if set(categories) & set(drop_nulls(paper.categories))
        ]
        names = {name for authors in author_lists for name in authors}
        neighbours = build_adjacency(author_lists)
        for source, target in (
            (request.source_name, request.target_name) for request in data.name_requests
        ):
            yield (
                bounded_distance(neighbours, source, target, 10)
                if source in names
                else None
            )

    return zip(
        (r.request_id for r in data.name_requests),
        compute_distances(STATISTICS_CATEGORIES),
        compute_distances([*STATISTICS_CATEGORIES, "math.ST"]),
    )


def first_connected(data):
    link_times = defaultdict(dict)
    for paper in sorted(
        (paper for paper in data.catalogue if paper.published),
        key=lambda paper: paper.published,
    ):
        for name_1, name_2 in combinations(set(paper.names), 2):
            link_times[name_2][name_1] = link_times[name_1].setdefault(
                name_2, paper.published
            )
    for request in data.name_requests:
        frontier = dict(link_times[request.source_name])
        candidates = []
        for length in range(1, get_depth_limit(request, 3) + 1):
            if (
                request.target_name in frontier
                and request.target_name != request.source_name
            ):
                candidates.append((frontier[request.target_name], length))
            next_frontier = {}
            for name, time in frontier.items():
                for neighbour, linked_at in link_times[name].items():
                    next_frontier[neighbour] = min(
                        max(time, linked_at),
                        next_frontier.get(neighbour, max(time, linked_at)),
                    )
            frontier = next_frontier
        yield request.request_id, *min(candidates, default=(None, None))


def link_cost(data, u, v):
    return 1 / len({edge.paper_id for edge in data.edges_between[frozenset((u, v))]})


def least_cost(data, source, target, limit):
    hops_to_target = bfs_distances(data.neighbours, target, limit=limit)
    costs = {source: 0.0}
    for remaining_hops in reversed(range(limit)):
        for vertex, cost in list(costs.items()):
            for neighbour in data.neighbours.get(vertex, ()):
                if hops_to_target.get(neighbour, limit) <= remaining_hops:
                    costs[neighbour] = min(
                        costs.get(neighbour, limit),
                        cost + link_cost(data, vertex, neighbour),
                    )
    return costs[target]


def collaboration_number(data):
    root = min(
        data.ids,
        key=lambda vertex: (-len(data.neighbours.get(vertex, ())), vertex),
        default=None,
    )
    distances = bfs_distances(data.neighbours, root)
    for vertex in data.ids:
        distance = distances.get(vertex)
        predecessors = (
            (v for v in data.neighbours[vertex] if distances[v] < distance)
            if distance
            else ()
        )
        yield vertex, distance, min(predecessors, default=None)


def new_pair_distance(data):
    stored_ids = {edge.paper_id for edge in data.collabs}
    author_lists = (
        drop_nulls(list(map(data.id_of.get, paper.names)))
        for paper in data.catalogue
        if paper.paper_id not in stored_ids
    )
    pair_counts = Counter(
        pair
        for authors in author_lists
        for pair in combinations(sorted(set(authors)), 2)
    )
    for source, source_pairs in group_by(pair_counts, lambda pair: pair[0]).items():
        distances = bfs_distances(data.neighbours, source, limit=2)
        for _, target in source_pairs:
            within_three_hops = any(
                vertex in distances for vertex in data.neighbours.get(target, ())
            )
            yield source, target, pair_counts[source, target], distances.get(
                target, 3 if within_three_hops else None
            )


def source_reach_profile(data):
    for source in data.sources:
        counts = Counter(bfs_distances(data.neighbours, source).values())
        for distance, n_vertices in counts.items():
            yield source, distance, n_vertices, sum(
                counts[depth] for depth in range(distance + 1)
            )


def neighborhood_export(data):
    distances = bfs_distances(data.neighbours, *data.sources, limit=2)
    edges = (
        edge
        for edge in data.collabs
        if edge.src in distances and edge.dest in distances
    )
    return [
        (
            edge.src,
            edge.dest,
            edge.paper_id,
            edge.title,
            distances[edge.src],
            distances[edge.dest],
        )
        for edge in edges
    ]


def connected_components(data):
    return [
        (vertex, *label)
        for component in data.islands
        for label in [(min(component), len(component))]
        for vertex in component
    ]


def components_after_merge(data):
    author_lists = [
        [data.id_of.get(name, name) for name in paper.names] for paper in data.catalogue
    ]
    sizes = {min(component): len(component) for component in data.islands}
    for component in islands(
        build_adjacency(
            [*author_lists, *((edge.src, edge.dest) for edge in data.collabs)]
        ),
        data.ids,
    ):
        merged_ids = component & sizes.keys()
        yield from (
            (component_id, sizes[component_id], min(merged_ids), len(component))
            for component_id in merged_ids
        )


def cut_authors(data):
    for vertex, adjacent in data.neighbours.items():
        if (
            len(
                islands(
                    {
                        neighbour: data.neighbours[neighbour] & adjacent
                        for neighbour in adjacent
                    },
                    adjacent,
                )
            )
            > 1
        ):
            sizes = sorted(map(len, islands(data.neighbours, adjacent, without=vertex)))
            if len(sizes) > 1:
                yield vertex, data.name_of.get(vertex), len(sizes), sum(sizes[:-1])


def name_variant_pairs(data):
    def get_blocking_key(author):
        chars = (
            c
            for c in unicodedata.normalize("NFD", author.name)
            if not unicodedata.category(c).startswith("M")
        )
        words = re.findall(r"[^ \t\r\n]+", "".join(chars).lower())
        return (words[0][0], words[-1]) if len(words) > 1 else author.id

    for block in group_by(
        sorted(data.authors, key=lambda author: author.id), get_blocking_key
    ).values():
        for left, right in combinations(block, 2):
            left_neighbours = data.neighbours.get(left.id, set())
            if common_neighbours := left_neighbours & data.neighbours.get(
                right.id, set()
            ):
                yield left.id, right.id, left.name, right.name, len(
                    common_neighbours
                ), right.id in left_neighbours


def pagerank(neighbours):
    scores = dict.fromkeys(neighbours, 1.0)
    for _ in range(100):
        contributions = {
            vertex: scores[vertex] / len(adjacent)
            for vertex, adjacent in neighbours.items()
        }
        scores = {
            vertex: 0.15 + 0.85 * sum(map(contributions.get, adjacent))
            for vertex, adjacent in neighbours.items()
        }
    return scores


def betweenness(neighbours):
    centrality, n = Counter(), len(neighbours)
    for source in neighbours:
        distances, counts = count_shortest_paths(neighbours, source)
        dependency = Counter()
        for vertex in list(distances)[:0:-1]:
            centrality[vertex] += dependency[vertex] / (n * (n - 1))
            for neighbour in neighbours[vertex]:
                if distances[neighbour] < distances[vertex]:
                    dependency[neighbour] += (
                        counts[neighbour] / counts[vertex] * (1 + dependency[vertex])
                    )
    return centrality


def modularity(neighbours, communities):
    n_arcs = sum(map(len, neighbours.values()))
    n_internal_arcs = 0
    volumes = Counter()
    for vertex, adjacent in neighbours.items():
        volumes[communities[vertex]] += len(adjacent)
        n_internal_arcs += sum(
            communities[neighbour] == communities[vertex] for neighbour in adjacent
        )
    return n_internal_arcs / n_arcs - sum(
        (volume / n_arcs) ** 2 for volume in volumes.values()
    )


def core_numbers(data):
    degrees, k = {
        vertex: len(data.neighbours.get(vertex, ())) for vertex in data.ids
    }, 0
    while degrees:
        peeled = [vertex for vertex, degree in degrees.items() if degree <= k]
        for vertex in peeled:
            del degrees[vertex]
            yield vertex, k
        for neighbour in (
            v
            for vertex in peeled
            for v in data.neighbours.get(vertex, ())
            if v in degrees
        ):
            degrees[neighbour] -= 1
        k += not peeled
