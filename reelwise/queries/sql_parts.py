"""Common table expressions shared by the DuckDB queries.

They favor simplicity over performance and use all-pairs comparisons where needed, so they are only suitable
for small tables. Each comment names the CTEs that the fragment defines.
"""

# current, train and test: the latest valid rating per user and movie with an is_test flag, and the train/test split.
SPLIT_CTE = """
current AS (
    SELECT user_id, movie_id, rating,
           ('0x' || md5('42:' || user_id || ':' || movie_id)[:8])::BIGINT % 100 < 20 AS is_test
    FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1),
train AS (SELECT user_id, movie_id, rating FROM current WHERE NOT is_test),
test AS (SELECT user_id, movie_id, rating FROM current WHERE is_test)"""

# likes: distinct user-movie pairs with a rating of at least 4.
LIKES_CTE = """
likes AS (
    SELECT DISTINCT user_id, movie_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating >= 4 AND NOT isnan(rating))"""

# stats and charts: rating statistics per movie, and both popularity rankings with no top-N limit.
STATS_CTE = """
stats AS (
    SELECT movie_id, count(*) AS n_rows, count(*) FILTER (isfinite(rating)) AS num_ratings,
           avg(rating) FILTER (isfinite(rating)) AS average_rating
    FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id),
charts AS (
    SELECT 'most_rated' AS chart, row_number() OVER (ORDER BY n_rows DESC, movie_id)::INT AS rank, movie_id,
           n_rows AS num_ratings, NULL::DOUBLE AS average_rating
    FROM stats
    UNION ALL
    SELECT 'top_rated', row_number() OVER (ORDER BY round(average_rating, 9) DESC, movie_id)::INT, movie_id,
           num_ratings, average_rating
    FROM stats WHERE num_ratings >= 500)"""

# movie_labels: each movie's distinct genre labels.
GENRE_LABELS_CTE = """
movie_labels AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, trim(lower(unnest(string_split(genres, '|'))), ' ') AS genre FROM movies)
    WHERE genre NOT IN ('', '(no genres listed)'))"""

# Strip leading and trailing Unicode whitespace from query_text.
CLEANED_QUERY_EXPR = (
    r"regexp_replace(query_text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')"
)

# Tokenize the genres column without removing the stop word.
GENRE_TOKENS_EXPR = (
    r"regexp_extract_all(lower(coalesce(genres, '')), '[\p{L}\p{N}_]{2,}')"
)

# matches: the best fuzzy title match per request. Strings are split recursively at their longest common substring.
TITLE_MATCHES_CTE = f"""
typed AS (SELECT request_id, {CLEANED_QUERY_EXPR} AS cleaned FROM requests),
pieces(cleaned, title, a, b, matched) AS (
    SELECT DISTINCT cleaned, title, title, cleaned, 0::BIGINT FROM typed, movies
    WHERE title <> '' AND 10 * least(length(title), length(cleaned)) >= 3 * (length(title) + length(cleaned))
    UNION ALL
    SELECT cleaned, title, unnest([left(a, i - 1), substr(a, i + k)]), unnest([left(b, j - 1), substr(b, j + k)]),
           unnest([k, 0])
    FROM (SELECT *, -best[1] AS k, best[2] AS i, instr(b, substr(a, best[2], -best[1])) AS j
          FROM (SELECT *, list_min(flatten([
                              [[-n, p] FOR n IN range(1, least(length(b), length(a) - p + 1) + 1)
                               IF contains(b, substr(a, p, n))]
                              FOR p IN range(1, length(a) + 1)])) AS best
                FROM pieces WHERE a <> '' AND b <> '')
          WHERE best IS NOT NULL)),
closest AS (
    SELECT cleaned, title, 2e0 * sum(matched) / (length(cleaned) + length(title)) AS ratio
    FROM pieces GROUP BY cleaned, title HAVING ratio >= 0.6
    QUALIFY row_number() OVER (PARTITION BY cleaned ORDER BY ratio DESC, title DESC) = 1),
matches AS (
    SELECT request_id, cleaned, movie_id, title, ratio
    FROM typed LEFT JOIN closest USING (cleaned)
    LEFT JOIN (SELECT title, min(movie_id) AS movie_id FROM movies GROUP BY title) USING (title))"""

# stand_ins: each request's seed movie and proxy user (the lowest user_id that liked the seed).
PROXY_USERS_CTE = f"""{TITLE_MATCHES_CTE}, {LIKES_CTE},
stand_ins AS (
    SELECT request_id, movie_id AS seed_id, min(user_id) AS user_id
    FROM matches LEFT JOIN likes USING (movie_id) GROUP BY ALL)"""

# latest_movies and merged_movies: the latest change per movie, and the catalogue after merging those changes.
MERGED_MOVIES_CTE = """
latest_movies AS (
    FROM movie_changes QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, change_id DESC) = 1),
merged_movies AS (
    SELECT movie_id, title, genres FROM movies ANTI JOIN latest_movies USING (movie_id)
    UNION ALL
    SELECT movie_id, title, genres FROM latest_movies WHERE NOT is_deleted)"""

# counted and merged_ratings: the valid rating changes, and the ratings after merging those changes.
MERGED_RATINGS_CTE = """
counted AS (
    SELECT user_id, movie_id, change_id, if(is_deleted, NULL, rating) AS rating, rated_at, is_deleted
    FROM rating_changes c
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND (is_deleted OR c.rating BETWEEN 0.5 AND 5)),
contenders AS (
    FROM counted
    UNION ALL
    SELECT user_id, movie_id, NULL, rating, rated_at, false FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5),
merged_ratings AS (
    SELECT user_id, movie_id, rating, rated_at, change_id FROM contenders
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, change_id DESC NULLS LAST, rating DESC))"""

# rating_records: every input line with its parsed fields and a validity flag (loads).
RATING_RECORDS_CTE = r"""
rating_fields AS (
    SELECT *, [regexp_replace(field, '^"(.*)"$', '\1') FOR field IN string_split(line_text, ',')] AS f,
           bool_or(line_no = 1 AND line_text = 'userId,movieId,rating,timestamp')
               OVER (PARTITION BY file_name) AS header_ok
    FROM rating_lines),
rating_records AS (
    SELECT *, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
           try_cast(f[3] AS DOUBLE) AS rating, try_cast(f[4] AS BIGINT) AS rated_at,
           header_ok AND len(f) = 4 AND regexp_full_match(f[3], '(-?[0-9]+(\.[0-9]+)?)?') AND list_bool_and([
               field = '' OR (regexp_full_match(field, '-?[0-9]+') AND try_cast(field AS BIGINT) IS NOT NULL)
               FOR field IN [f[1], f[2], f[4]]]) AS loads
    FROM rating_fields)"""


def term_counts_subquery(movies_table: str = "movies") -> str:
    """Build a subquery of genre term frequencies as ``(movie_id, term, tf)``."""
    return f"""
    SELECT movie_id, term, count(*)::INT AS tf FROM (SELECT movie_id, unnest({GENRE_TOKENS_EXPR}) AS term FROM {movies_table})
    WHERE term <> 'no' GROUP BY ALL"""


def tfidf_cte(movies_table: str = "movies", with_cast: bool = False) -> str:
    """Build the TF-IDF CTEs: vocabulary, weights, cosines (positive only) and all_cosines (all movie pairs)."""
    actor_terms_sql = f"""
    UNION ALL
    SELECT DISTINCT movie_id, '#' || actor_id, 1 FROM credits JOIN {movies_table} USING (movie_id)
    WHERE actor_id IS NOT NULL"""
    return f"""
counts AS ({term_counts_subquery(movies_table)} {actor_terms_sql if with_cast else ""}),
vocabulary AS (
    SELECT term, count(*) AS df, ln((1 + (SELECT count(*) FROM {movies_table})) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term),
weights AS (
    SELECT movie_id, term, tf, tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY movie_id)) AS weight
    FROM counts JOIN vocabulary USING (term)),
cosines AS (
    SELECT a.movie_id AS seed_id, b.movie_id, sum(a.weight * b.weight) AS similarity
    FROM weights a JOIN weights b USING (term) GROUP BY ALL),
all_cosines AS (
    SELECT seed_id, movie_id, coalesce(similarity, 0) AS similarity
    FROM (SELECT a.movie_id AS seed_id, b.movie_id FROM {movies_table} a, {movies_table} b)
    LEFT JOIN cosines USING (seed_id, movie_id))"""


def rank(
    partition_by: str, score: str, tiebreaker: str = "movie_id", decimals: int = 9
) -> str:
    """Build a ``rank`` expression that orders each partition by rounded score, descending."""
    return f"row_number() OVER (PARTITION BY {partition_by} ORDER BY round({score}, {decimals}) DESC, {tiebreaker})::INT AS rank"


# similar_lists: the ten nearest neighbors of each movie, excluding itself. Must follow tfidf_cte().
SIMILAR_LISTS_CTE = f"""
similar_lists AS (
    SELECT seed_id, {rank("seed_id", "similarity")}, movie_id, similarity FROM all_cosines
    WHERE seed_id <> movie_id QUALIFY rank <= 10)"""


def user_neighbors_cte(pairs_table: str) -> str:
    """Build the user_cosines, neighbors (ranked) and estimates CTEs for user-movie pairs. Must follow ``SPLIT_CTE``."""
    return f"""
asking AS MATERIALIZED (FROM train WHERE user_id IN (SELECT user_id FROM {pairs_table})),
user_cosines AS (
    SELECT a.user_id, b.user_id AS neighbor_id,
           sum(a.rating * b.rating) / sqrt(sum(a.rating * a.rating) * sum(b.rating * b.rating)) AS similarity,
           count(*) AS support
    FROM asking a JOIN train b USING (movie_id) GROUP BY ALL),
neighbors AS (
    SELECT p.user_id, p.movie_id, similarity, t.rating, {rank("p.user_id, p.movie_id", "similarity", "neighbor_id")}
    FROM {pairs_table} p JOIN train t USING (movie_id)
    JOIN user_cosines c ON c.user_id = p.user_id AND c.neighbor_id = t.user_id),
estimates AS (
    SELECT p.*, coalesce(weighted, (SELECT avg(rating) FROM train)) AS estimate, coalesce(n, 0)::INT AS actual_k
    FROM {pairs_table} p LEFT JOIN (
        SELECT user_id, movie_id, sum(similarity * rating) / sum(similarity) AS weighted, count(*) AS n
        FROM neighbors WHERE rank <= 40 GROUP BY ALL) USING (user_id, movie_id))"""


def unrated_candidates_cte(users_table: str) -> str:
    """Build the candidates CTE: for each user in ``users_table``, the catalogue movies they have no ratings row for."""
    return f"""
candidates AS (
    SELECT user_id, movie_id FROM (SELECT DISTINCT user_id FROM {users_table}), movies WHERE user_id IS NOT NULL
    EXCEPT
    SELECT user_id, movie_id FROM ratings)"""
