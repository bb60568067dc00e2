"""Dense reference implementations of the features, for checking results by brute-force all-pairs scoring."""

import math
import re
from collections import Counter, defaultdict

import numpy as np

from reelwright.plans.modelling_sql import DENORMALISED_FILMS
from tests.helpers import read_records, run_sql


class ReferenceFeatures:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        lexicon = read_records(data_dir, "lexicon")
        self.stop_words = {entry["word"] for entry in lexicon if entry["is_stop"]}
        self.vectors = {
            entry["word"]: np.array(entry["vector"])
            for entry in lexicon
            if entry["vector"]
        }

    def terms(self, text):
        return [
            term
            for term in re.findall(r"\w\w+", (text or "").lower())
            if term not in self.stop_words
        ]

    def tfidf(self, texts):
        term_counts = [Counter(self.terms(text)) for text in texts]
        corpus_freq, doc_freq = Counter(), Counter()
        for counts in term_counts:
            corpus_freq.update(counts)
            doc_freq.update(counts.keys())
        vocabulary = {
            term: i
            for i, term in enumerate(
                sorted(corpus_freq, key=lambda term: (-corpus_freq[term], term))[:5000]
            )
        }
        matrix = np.zeros((len(texts), len(vocabulary)))
        for row, counts in enumerate(term_counts):
            for term in counts.keys() & vocabulary.keys():
                matrix[row, vocabulary[term]] = counts[term] * (
                    math.log((1 + len(texts)) / (1 + doc_freq[term])) + 1
                )
        return l2_normalise(matrix)

    def embed(self, texts):
        word_vectors = (
            [self.vectors[term] for term in self.terms(text) if term in self.vectors]
            for text in texts
        )
        return np.array(
            [
                np.mean(vectors, axis=0) if vectors else np.zeros(384)
                for vectors in word_vectors
            ]
        )

    def movies(self):
        required = ("title", "genres", "plot_summary", "votes")
        return [
            film
            for film in read_records(self.data_dir, "movies")
            if None not in map(film.get, required)
        ]

    def movie_keywords(self):
        def build_text(film):
            people = (
                "Unknown" if film[role] is None else film[role]
                for role in ("stars", "director")
            )
            genres = {genre.strip(" ") for genre in film["genres"].split(",")}
            return " ".join([film["title"], *genres, *people, film["plot_summary"]])

        films = self.movies()
        return [film["movie_id"] for film in films], self.tfidf(
            [build_text(film) for film in films]
        )

    def movie_plots(self):
        films = self.movies()
        return [film["movie_id"] for film in films], l2_normalise(
            self.embed(film["plot_summary"] for film in films)
        )

    def fused_films(self):
        films = run_sql(self.data_dir, DENORMALISED_FILMS)
        keywords = self.tfidf(
            [
                " ".join(film[name] or "" for name in ("title", "genres", "stars"))
                for film in films
            ]
        )
        fused = l2_normalise(
            np.hstack([keywords, self.embed(film["plot_summary"] for film in films)])
        )
        return [
            film["films_id"] for film, row in zip(films, fused) if row.any()
        ], fused[fused.any(axis=1)]


def l2_normalise(matrix):
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def exact_neighbours(ids, vectors, k):
    """Return (id, rank, similar_id) for each vector's top-k positive-score neighbours, breaking ties by lowest id."""
    neighbours = []
    for row, scores in enumerate(vectors @ vectors.T):
        candidates = sorted(
            (-round(score, 6), ids[i])
            for i, score in enumerate(scores)
            if i != row and score > 0
        )
        neighbours += [
            (ids[row], rank, similar_id)
            for rank, (_, similar_id) in enumerate(candidates[:k], 1)
        ]
    return sorted(neighbours)


def neighbour_recall(rows, ids, vectors, k, positive):
    """Assert that (id, rank, similar_id, score) rows are well formed and correctly scored, and return recall@k."""
    index_by_id = {item_id: i for i, item_id in enumerate(ids)}
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    neighbours_by_id = defaultdict(list)
    for item_id, *match in sorted(rows):
        neighbours_by_id[item_id].append(match)
    assert neighbours_by_id.keys() <= index_by_id.keys()
    hits = num_expected = 0
    for item_id, row in zip(ids, scores):
        top_scores = np.sort(row[row > (0 if positive else -np.inf)])[::-1][:k]
        assert [rank for rank, _, _ in neighbours_by_id[item_id]] == list(
            range(1, len(top_scores) + 1)
        )
        assert len(
            {similar_id for _, similar_id, _ in neighbours_by_id[item_id]}
        ) == len(top_scores)
        actual_scores = np.array([score for _, _, score in neighbours_by_id[item_id]])
        assert np.allclose(
            actual_scores,
            [
                row[index_by_id[similar_id]]
                for _, similar_id, _ in neighbours_by_id[item_id]
            ],
            rtol=0,
            atol=1e-9,
        )
        assert (np.diff(actual_scores) <= 1e-6).all()
        hits += (actual_scores >= top_scores[-1:] - 1e-6).sum()
        num_expected += len(top_scores)
    return hits / num_expected
