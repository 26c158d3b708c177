"""DuckDB statements that state what the jobs in ``jobs.py`` return.

They run over views named like the input tables (catalog_movies,
user_ratings, lookup_responses) and serve as independent checks of the Spark
plans: the reports here join individual ratings before grouping, while the
Spark plans aggregate per movie first.  Ties follow the same documented
order; means round half up on their shortest decimal form.
"""

from __future__ import annotations

# Unicode white space for RE2: \s covers tab, newline, form feed, return and
# blank; \p{Z} the space separators (U+00A0, U+3000, ...); plus U+0085 and
# the vertical tab.
_WS = r"[\s\p{Z}\x{85}\x{0B}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _round2(expr: str) -> str:
    return f"CAST(ROUND(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)"


_YEAR = r"\(([0-9]{4})\)" + _WS + "*$"
_YEAR_GROUP = r"\([0-9]{4}\)" + _WS + "*$"
_NUMERAL = "^" + _WS + r"*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?" + _WS + "*$"

TITLES_CTE = f"""
titles AS (
  SELECT movie_id, title, genres,
         TRY_CAST(NULLIF(regexp_extract(title, '{_YEAR}', 1), '') AS INTEGER) AS release_year,
         {_strip(f"regexp_replace(title, '{_YEAR_GROUP}', '')")} AS clean_title
  FROM catalog_movies),
years AS (
  SELECT *, CAST(release_year - release_year % 10 AS INTEGER) AS decade FROM titles)"""

GENRES_CTE = f"""
tokens AS (
  SELECT movie_id, UNNEST(string_split(genres, '|')) AS raw_token,
         UNNEST(range(1, len(string_split(genres, '|')) + 1)) AS position
  FROM catalog_movies WHERE genres IS NOT NULL),
pairs AS (
  SELECT movie_id, CAST(position AS INTEGER) AS position, {_strip("raw_token")} AS genre_name FROM tokens),
genres AS (
  SELECT CAST(row_number() OVER (ORDER BY genre_name) AS BIGINT) AS genre_id, genre_name
  FROM (SELECT DISTINCT genre_name FROM pairs)),
movie_genres AS (
  SELECT p.movie_id, g.genre_id FROM pairs p JOIN genres g USING (genre_name))"""

RESPONSES_CTE = """
checked AS (
  SELECT *, CASE WHEN json_valid(body) THEN body END AS jbody FROM lookup_responses),
objects AS (
  SELECT *, CASE WHEN json_type(jbody) = 'OBJECT' THEN jbody END AS obody FROM checked),
classified AS (
  SELECT req_title, req_year, body, http_status, fetched_at, obody,
         CASE WHEN body IS NULL THEN 'failed'
              WHEN obody IS NULL THEN 'not_json'
              WHEN json_extract(obody, '$.Response')::VARCHAR = '"True"' THEN 'hit'
              ELSE 'miss' END AS outcome
  FROM objects),
latest_hit AS (
  SELECT * FROM (
    SELECT req_title, req_year, body, obody, fetched_at,
           row_number() OVER (PARTITION BY req_title, req_year ORDER BY fetched_at DESC, body DESC) AS rn
    FROM classified WHERE outcome = 'hit') WHERE rn = 1)"""


def _fields(src: str) -> str:
    rating = f"json_extract_string({src}, '$.imdbRating')"
    return f"""json_extract_string({src}, '$.imdbID') AS imdb_id,
       json_extract_string({src}, '$.Director') AS director,
       json_extract_string({src}, '$.Plot') AS plot,
       json_extract_string({src}, '$.BoxOffice') AS box_office,
       json_extract_string({src}, '$.Runtime') AS runtime,
       CASE WHEN regexp_matches({rating}, '{_NUMERAL}')
            THEN TRY_CAST({_strip(rating)} AS DOUBLE) END AS imdb_rating"""


ENRICHED_CTE = f"""
fields AS (SELECT req_title, req_year, {_fields("obody")} FROM latest_hit),
movies AS (
  SELECT y.movie_id, y.title, y.release_year, f.imdb_id, f.director, f.plot, f.box_office, f.runtime,
         f.imdb_rating, y.decade
  FROM years y LEFT JOIN fields f
    ON y.clean_title = f.req_title AND y.release_year IS NOT DISTINCT FROM f.req_year)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


PARSE_TITLES_SQL = _with(TITLES_CTE) + "SELECT movie_id, release_year, clean_title, decade FROM years"

EXPLODE_GENRES_SQL = _with(GENRES_CTE) + "SELECT movie_id, position, genre_name FROM pairs"

MOVIE_GENRE_LIST_SQL = _with(GENRES_CTE) + """
SELECT movie_id, string_agg(genre_name, ', ' ORDER BY genre_name) AS genres, count(*) AS genre_count
FROM pairs GROUP BY movie_id"""

GENRE_TOKEN_ANOMALIES_SQL = _with(GENRES_CTE, f"""
tok AS (SELECT raw_token, count(*) AS occurrences FROM tokens GROUP BY raw_token),
tn AS (SELECT raw_token, occurrences, {_strip("raw_token")} AS genre_name FROM tok),
sp AS (SELECT genre_name, sum(occurrences) AS pieces FROM tn GROUP BY genre_name),
rk AS (SELECT genre_name, count(*) OVER (PARTITION BY lower(genre_name)) AS n,
              row_number() OVER (PARTITION BY lower(genre_name) ORDER BY pieces DESC, genre_name) AS rn
       FROM sp),
labelled AS (
  SELECT raw_token, genre_name,
         CASE WHEN genre_name = '' THEN 'empty' WHEN raw_token <> genre_name THEN 'padded'
              WHEN n > 1 AND rn > 1 THEN 'case_variant' END AS issue, occurrences
  FROM tn JOIN rk USING (genre_name))""") + "SELECT * FROM labelled WHERE issue IS NOT NULL"

GENRE_COOCCURRENCE_SQL = _with(GENRES_CTE, """
d AS (SELECT DISTINCT movie_id, genre_name FROM pairs)""") + """
SELECT a.genre_name AS genre_a, b.genre_name AS genre_b, count(*) AS movies
FROM d a JOIN d b ON a.movie_id = b.movie_id AND a.genre_name < b.genre_name
GROUP BY a.genre_name, b.genre_name"""

TITLE_YEAR_COLLISIONS_SQL = _with(TITLES_CTE) + """
SELECT clean_title, release_year, count(*) AS movie_count, list(movie_id ORDER BY movie_id) AS movie_ids
FROM titles GROUP BY clean_title, release_year HAVING count(*) >= 2"""

LOOKUP_REQUESTS_SQL = _with(TITLES_CTE) + """
SELECT DISTINCT clean_title AS req_title, release_year AS req_year, 'movie' AS req_type
FROM (SELECT * FROM titles ORDER BY movie_id LIMIT 50)"""

PARSE_RESPONSES_SQL = _with(RESPONSES_CTE) + f"""
SELECT req_title, req_year, fetched_at, {_fields("obody")} FROM classified WHERE outcome = 'hit'"""

RESPONSE_CACHE_LATEST_SQL = _with(RESPONSES_CTE, """
attempts AS (SELECT req_title, req_year, count(*) AS attempts FROM lookup_responses GROUP BY ALL)""") + """
SELECT h.req_title, h.req_year, h.body, h.fetched_at, a.attempts
FROM latest_hit h JOIN attempts a
  ON h.req_title = a.req_title AND h.req_year IS NOT DISTINCT FROM a.req_year"""

ENRICH_MOVIES_SQL = _with(TITLES_CTE, RESPONSES_CTE, ENRICHED_CTE) + """
SELECT movie_id, imdb_id, director, plot, box_office, runtime, imdb_rating FROM movies"""

LOOKUP_RESUME_PENDING_SQL = _with(TITLES_CTE, RESPONSES_CTE, """
keys AS (SELECT DISTINCT clean_title AS req_title, release_year AS req_year FROM titles),
per_key AS (SELECT req_title, req_year, count(*) AS attempts, max(fetched_at) AS last_attempt,
                   bool_or(outcome = 'hit') AS done
            FROM classified GROUP BY ALL)""") + """
SELECT k.req_title, k.req_year, coalesce(p.attempts, 0) AS attempts, p.last_attempt
FROM keys k LEFT JOIN per_key p ON k.req_title = p.req_title AND k.req_year IS NOT DISTINCT FROM p.req_year
WHERE NOT coalesce(p.done, false)"""

LOOKUP_OUTCOME_REPORT_SQL = _with(RESPONSES_CTE, """
per AS (SELECT outcome, count(*) AS responses,
               count(DISTINCT {'t': req_title, 'y': req_year}) AS request_keys
        FROM classified GROUP BY outcome),
o AS (SELECT * FROM (VALUES ('failed'), ('not_json'), ('hit'), ('miss')) v(outcome))""") + """
SELECT o.outcome, coalesce(p.responses, 0) AS responses, coalesce(p.request_keys, 0) AS request_keys,
       coalesce(p.responses, 0) / (SELECT count(*) FROM lookup_responses) AS share
FROM o LEFT JOIN per p USING (outcome)"""

ENRICHMENT_COVERAGE_BY_DECADE_SQL = _with(TITLES_CTE, RESPONSES_CTE, ENRICHED_CTE, """
per_key AS (SELECT req_title, req_year, bool_or(outcome = 'hit') AS hit FROM classified GROUP BY ALL)""") + """
SELECT y.decade, count(*) AS movies, count(p.req_title) AS requested,
       count(*) FILTER (WHERE p.hit) AS hits, count(m.imdb_rating) AS rated,
       count(*) FILTER (WHERE p.hit) / count(*) AS hit_rate
FROM years y
LEFT JOIN per_key p ON y.clean_title = p.req_title AND y.release_year IS NOT DISTINCT FROM p.req_year
JOIN movies m ON m.movie_id = y.movie_id
GROUP BY y.decade"""

_RATED = """
rated AS (SELECT r.* FROM user_ratings r JOIN catalog_movies m ON r.movie_id = m.movie_id)"""

MOVIE_RATING_STATS_SQL = _with(_RATED) + """
SELECT movie_id, count(*) AS rating_count, sum(rating) AS rating_sum, sum(rating) / count(*) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating, count(DISTINCT user_id) AS distinct_users
FROM rated GROUP BY movie_id"""

LATEST_RATING_PER_USER_MOVIE_SQL = """
SELECT user_id, movie_id, rating, rated_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn,
         count(*) OVER (PARTITION BY user_id, movie_id) AS versions
  FROM user_ratings WHERE movie_id IS NOT NULL) WHERE rn = 1"""

DUPLICATE_RATINGS_REPORT_SQL = """
SELECT user_id, movie_id, rating, rated_at, count(*) AS copies
FROM user_ratings GROUP BY user_id, movie_id, rating, rated_at HAVING count(*) > 1"""

ORPHAN_RATINGS_REPORT_SQL = """
SELECT movie_id, count(*) AS ratings, count(DISTINCT user_id) AS users,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM user_ratings
WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM catalog_movies)
GROUP BY movie_id"""

UNRATED_MOVIES_SQL = """
SELECT movie_id, title FROM catalog_movies
WHERE movie_id NOT IN (SELECT movie_id FROM user_ratings WHERE movie_id IS NOT NULL)"""

USER_ACTIVITY_SUMMARY_SQL = """
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies, avg(rating) AS avg_rating,
       to_timestamp(min(rated_at)) AS first_rated, to_timestamp(max(rated_at)) AS last_rated,
       count(DISTINCT rated_at // 86400) AS active_days
FROM user_ratings GROUP BY user_id"""

MOVIE_RATING_HISTOGRAM_SQL = _with(_RATED) + """
SELECT movie_id, rating, count(*) AS ratings,
       count(*) / sum(count(*)) OVER (PARTITION BY movie_id) AS share
FROM rated GROUP BY movie_id, rating"""

RATING_VALUE_DISTRIBUTION_SQL = """
SELECT rating, count(*) AS ratings, count(*) / (SELECT count(*) FROM user_ratings) AS share,
       rating = floor(rating) AS whole_star
FROM user_ratings GROUP BY rating"""

RATINGS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', DATE '1970-01-01' + CAST(rated_at // 86400 AS INTEGER)) AS DATE) AS month,
       count(*) AS ratings, count(DISTINCT user_id) AS users, avg(rating) AS avg_rating
FROM user_ratings GROUP BY 1"""

_JOINED = f"""
joined AS (SELECT m.movie_id, m.title, m.release_year, m.decade, m.director, m.imdb_rating, r.user_id, r.rating
           FROM movies m JOIN user_ratings r ON m.movie_id = r.movie_id),
named AS (SELECT mg.movie_id, g.genre_name FROM movie_genres mg JOIN genres g USING (genre_id))"""

_REPORT_BASE = (TITLES_CTE, RESPONSES_CTE, ENRICHED_CTE, GENRES_CTE, _JOINED)

TOP_MOVIE_SQL = _with(*_REPORT_BASE) + f"""
SELECT title, {_round2("a")} AS average_rating, n AS rating_count FROM (
  SELECT movie_id, title, avg(rating) AS a, count(rating) AS n FROM joined GROUP BY movie_id, title
  HAVING count(rating) >= 10)
ORDER BY a DESC, movie_id LIMIT 1"""

TOP_GENRES_SQL = _with(*_REPORT_BASE) + f"""
SELECT genre_name, {_round2("avg(rating)")} AS average_rating, count(DISTINCT movie_id) AS movie_count,
       count(*) AS total_ratings
FROM named JOIN joined USING (movie_id) GROUP BY genre_name HAVING count(*) >= 100
ORDER BY avg(rating) DESC, genre_name LIMIT 5"""

TOP_DIRECTOR_SQL = _with(*_REPORT_BASE) + """
SELECT director, count(*) AS movie_count FROM movies
WHERE director IS NOT NULL AND director <> '' AND director <> 'N/A'
GROUP BY director ORDER BY movie_count DESC, director LIMIT 1"""

RATINGS_BY_YEAR_SQL = _with(*_REPORT_BASE) + f"""
SELECT release_year, {_round2("avg(rating)")} AS average_rating, count(DISTINCT movie_id) AS movie_count,
       count(rating) AS total_ratings
FROM joined WHERE release_year IS NOT NULL GROUP BY release_year ORDER BY release_year DESC"""

TOP_MOVIES_WITH_GENRES_SQL = _with(*_REPORT_BASE, """
lists AS (SELECT movie_id, string_agg(genre_name, ', ' ORDER BY genre_name) AS genres FROM named GROUP BY movie_id),
best AS (SELECT movie_id, title, release_year, director, avg(rating) AS a, count(rating) AS n
         FROM joined GROUP BY movie_id, title, release_year, director HAVING count(rating) >= 20)""") + f"""
SELECT b.title, b.release_year, b.director, {_round2("b.a")} AS average_rating, b.n AS rating_count,
       coalesce(l.genres, 'N/A') AS genres
FROM best b LEFT JOIN lists l USING (movie_id) ORDER BY b.a DESC, b.movie_id LIMIT 10"""

RATINGS_BY_DECADE_SQL = _with(*_REPORT_BASE) + f"""
SELECT decade, count(DISTINCT movie_id) AS movie_count, {_round2("avg(rating)")} AS avg_rating,
       {_round2("min(rating)")} AS min_rating, {_round2("max(rating)")} AS max_rating,
       count(rating) AS total_ratings
FROM joined WHERE decade IS NOT NULL GROUP BY decade ORDER BY decade DESC"""

ENRICHED_PREVIEW_SQL = _with(*_REPORT_BASE) + """
SELECT title, release_year, director, imdb_rating, substring(plot, 1, 50) || '...' AS plot_preview
FROM movies WHERE director IS NOT NULL ORDER BY movie_id LIMIT 5"""

TOP_MOVIE_PER_DECADE_SQL = _with(*_REPORT_BASE) + f"""
SELECT decade, movie_id, title, {_round2("a")} AS average_rating, n AS rating_count FROM (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY a DESC, movie_id) AS rk FROM (
    SELECT decade, movie_id, title, avg(rating) AS a, count(*) AS n FROM joined
    WHERE decade IS NOT NULL GROUP BY decade, movie_id, title HAVING count(*) >= 10))
WHERE rk = 1"""

GENRE_YEAR_RATINGS_SQL = _with(*_REPORT_BASE) + """
SELECT n.genre_name, j.release_year, count(*) AS ratings, count(DISTINCT j.movie_id) AS movies,
       avg(j.rating) AS avg_rating
FROM joined j JOIN named n USING (movie_id) WHERE j.release_year IS NOT NULL
GROUP BY n.genre_name, j.release_year"""

DIRECTOR_RATING_SUMMARY_SQL = _with(*_REPORT_BASE) + """
SELECT m.director, count(DISTINCT m.movie_id) AS movies, count(DISTINCT r.movie_id) AS rated_movies,
       count(r.rating) AS ratings, avg(r.rating) AS avg_rating
FROM movies m LEFT JOIN user_ratings r ON m.movie_id = r.movie_id
WHERE m.director IS NOT NULL AND m.director <> '' AND m.director <> 'N/A'
GROUP BY m.director"""

IMDB_USER_RATING_GAP_SQL = _with(*_REPORT_BASE) + """
SELECT movie_id, imdb_rating, avg(rating) AS avg_rating, count(*) AS rating_count,
       imdb_rating - 2 * avg(rating) AS gap
FROM joined WHERE imdb_rating IS NOT NULL GROUP BY movie_id, imdb_rating HAVING count(*) >= 20"""

DECADE_GENRE_SHARE_SQL = _with(*_REPORT_BASE, """
tot AS (SELECT decade, count(*) AS decade_ratings FROM joined WHERE decade IS NOT NULL GROUP BY decade)""") + """
SELECT j.decade, n.genre_name, count(*) AS ratings, count(*) / any_value(t.decade_ratings) AS share
FROM joined j JOIN named n USING (movie_id) JOIN tot t ON t.decade = j.decade
GROUP BY j.decade, n.genre_name"""

USER_GENRE_AFFINITY_SQL = _with(*_REPORT_BASE, """
um AS (SELECT user_id, avg(rating) AS user_mean FROM joined GROUP BY user_id)""") + """
SELECT j.user_id, n.genre_name, count(*) AS ratings, avg(j.rating) AS avg_rating,
       avg(j.rating) - any_value(u.user_mean) AS lift
FROM joined j JOIN named n USING (movie_id) JOIN um u ON u.user_id = j.user_id
GROUP BY j.user_id, n.genre_name"""

# Load tables: audit columns are compared through the load time of the job.
LOAD_GENRES_TABLE_SQL = _with(GENRES_CTE) + "SELECT genre_id, genre_name FROM genres"

LOAD_MOVIE_GENRES_TABLE_SQL = _with(GENRES_CTE) + "SELECT movie_id, genre_id FROM movie_genres"


def load_movies_table_sql(load_ts: str) -> str:
    return _with(TITLES_CTE, RESPONSES_CTE, ENRICHED_CTE) + f"""
SELECT movie_id, title, release_year, imdb_id, director, plot, box_office, runtime, imdb_rating, decade,
       TIMESTAMPTZ '{load_ts}' AS created_at, TIMESTAMPTZ '{load_ts}' AS updated_at
FROM movies"""


def movies_without_lookup_sql(load_ts: str) -> str:
    return _with(TITLES_CTE) + f"""
SELECT movie_id, title, release_year, NULL::VARCHAR AS imdb_id, NULL::VARCHAR AS director,
       NULL::VARCHAR AS plot, NULL::VARCHAR AS box_office, NULL::VARCHAR AS runtime,
       NULL::DOUBLE AS imdb_rating, decade,
       TIMESTAMPTZ '{load_ts}' AS created_at, TIMESTAMPTZ '{load_ts}' AS updated_at
FROM years"""


def load_ratings_table_sql(load_ts: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY user_id, movie_id NULLS LAST, rated_at, rating) AS rating_id,
       user_id, movie_id, rating, rated_at AS timestamp, TIMESTAMPTZ '{load_ts}' AS created_at
FROM user_ratings"""


CHECK_NOT_NULL_SQL = _with(GENRES_CTE) + """
SELECT * , required AND null_count > 0 AS violation FROM (
  SELECT 'movies' AS table_name, 'movie_id' AS column_name, count(*) FILTER (WHERE movie_id IS NULL) AS null_count,
         true AS required FROM catalog_movies
  UNION ALL SELECT 'movies', 'title', count(*) FILTER (WHERE title IS NULL), true FROM catalog_movies
  UNION ALL SELECT 'genres', 'genre_name', count(*) FILTER (WHERE genre_name IS NULL), true FROM genres
  UNION ALL SELECT 'ratings', 'user_id', count(*) FILTER (WHERE user_id IS NULL), true FROM user_ratings
  UNION ALL SELECT 'ratings', 'rating', count(*) FILTER (WHERE rating IS NULL), true FROM user_ratings
  UNION ALL SELECT 'ratings', 'movie_id', count(*) FILTER (WHERE movie_id IS NULL), false FROM user_ratings)"""

CHECK_UNIQUE_SQL = _with(GENRES_CTE, """
mv AS (SELECT {'k': movie_id} AS v FROM catalog_movies),
gn AS (SELECT {'k': genre_name} AS v FROM genres),
mg AS (SELECT {'a': movie_id, 'b': genre_id} AS v FROM movie_genres),
rt AS (SELECT {'k': row_number() OVER ()} AS v FROM user_ratings),
ti AS (SELECT {'k': title} AS v FROM catalog_movies),
keyed AS (
  SELECT 'movies' AS table_name, 'movie_id' AS key_columns, true AS required, v FROM mv
  UNION ALL SELECT 'genres', 'genre_name', true, v FROM gn
  UNION ALL SELECT 'movie_genres', 'movie_id,genre_id', true, v FROM mg
  UNION ALL SELECT 'ratings', 'rating_id', true, v FROM rt
  UNION ALL SELECT 'catalog_movies', 'title', false, v FROM ti),
per_value AS (SELECT table_name, key_columns, required, v, count(*) AS n FROM keyed GROUP BY ALL)""") + """
SELECT table_name, key_columns, sum(n)::BIGINT AS row_count, count(*) AS distinct_values,
       count(*) FILTER (WHERE n > 1) AS repeated_values, (sum(n) - count(*))::BIGINT AS excess_rows,
       any_value(required) AND sum(n) - count(*) > 0 AS violation
FROM per_value GROUP BY table_name, key_columns"""

CHECK_FOREIGN_KEYS_SQL = _with(GENRES_CTE) + """
SELECT 'ratings.movie_id' AS child, 'movies.movie_id' AS parent,
       count(*) FILTER (WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM catalog_movies)) AS orphan_rows,
       count(DISTINCT movie_id) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM catalog_movies)) AS orphan_values,
       count(*) FILTER (WHERE movie_id IS NULL) AS null_rows
FROM user_ratings
UNION ALL
SELECT 'movie_genres.movie_id', 'movies.movie_id',
       count(*) FILTER (WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT movie_id FROM catalog_movies)),
       count(DISTINCT movie_id) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM catalog_movies)),
       count(*) FILTER (WHERE movie_id IS NULL)
FROM movie_genres
UNION ALL
SELECT 'movie_genres.genre_id', 'genres.genre_id',
       count(*) FILTER (WHERE genre_id IS NOT NULL AND genre_id NOT IN (SELECT genre_id FROM genres)),
       count(DISTINCT genre_id) FILTER (WHERE genre_id NOT IN (SELECT genre_id FROM genres)),
       count(*) FILTER (WHERE genre_id IS NULL)
FROM movie_genres"""

ROW_COUNTS_SQL = _with(GENRES_CTE) + """
SELECT 'catalog_movies' AS table_name, 'read' AS stage, count(*) AS row_count FROM catalog_movies
UNION ALL SELECT 'user_ratings', 'read', count(*) FROM user_ratings
UNION ALL SELECT 'lookup_responses', 'read', count(*) FROM lookup_responses
UNION ALL SELECT 'movies', 'written', count(*) FROM catalog_movies
UNION ALL SELECT 'genres', 'written', count(*) FROM genres
UNION ALL SELECT 'movie_genres', 'written', count(*) FROM movie_genres
UNION ALL SELECT 'ratings', 'written', count(*) FROM user_ratings"""

MOVIE_ETL_FULL_REFRESH_SQL = _with(GENRES_CTE) + """
SELECT 'movies' AS table_name, count(*) AS row_count FROM catalog_movies
UNION ALL SELECT 'genres', count(*) FROM genres
UNION ALL SELECT 'movie_genres', count(*) FROM movie_genres
UNION ALL SELECT 'ratings', count(*) FROM user_ratings"""

_CENTRED = """
latest AS (
  SELECT user_id, movie_id, rating FROM (
    SELECT r.*, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS rn
    FROM user_ratings r WHERE movie_id IN (SELECT movie_id FROM catalog_movies)) WHERE rn = 1),
centred AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS c FROM latest)"""

SIMILAR_MOVIES_SQL = _with(_CENTRED, """
pair_sums AS (
  SELECT a.movie_id AS movie_id, b.movie_id AS other_movie_id, count(*) AS common_users,
         sum(a.c * b.c) AS dot, sum(a.c * a.c) AS sq_a, sum(b.c * b.c) AS sq_b
  FROM centred a JOIN centred b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
  GROUP BY a.movie_id, b.movie_id),
scored AS (
  SELECT movie_id, other_movie_id, common_users, dot / (sqrt(sq_a) * sqrt(sq_b)) AS similarity
  FROM pair_sums WHERE common_users >= 20 AND sq_a > 0 AND sq_b > 0)""") + """
SELECT movie_id, CAST(rank AS INTEGER) AS rank, other_movie_id, similarity, common_users FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id
                               ORDER BY similarity DESC, common_users DESC, other_movie_id) AS rank
  FROM scored) WHERE rank <= 10"""

REPORT_RUNNER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({sql})"
    for name, sql in [("top_movie", TOP_MOVIE_SQL), ("top_genres", TOP_GENRES_SQL),
                      ("top_director", TOP_DIRECTOR_SQL), ("ratings_by_year", RATINGS_BY_YEAR_SQL),
                      ("top_movies_with_genres", TOP_MOVIES_WITH_GENRES_SQL),
                      ("ratings_by_decade", RATINGS_BY_DECADE_SQL), ("enriched_preview", ENRICHED_PREVIEW_SQL)])

# The frequent-movie counts are exact, so the statement states them exactly.
FREQUENT_MOVIES_SQL = """
WITH per AS (SELECT movie_id, count(*) AS est_ratings FROM user_ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT movie_id, est_ratings FROM per WHERE est_ratings >= 0.01 * (SELECT sum(est_ratings) FROM per)"""

# The median is read exactly at rank ceil(n / 2) of each genre's ratings.
MEDIAN_BY_GENRE_SQL = _with(GENRES_CTE, """
rated AS (SELECT p.genre_name, r.rating FROM user_ratings r JOIN catalog_movies m ON r.movie_id = m.movie_id
          JOIN pairs p ON p.movie_id = r.movie_id),
ranked AS (SELECT genre_name, rating, row_number() OVER (PARTITION BY genre_name ORDER BY rating) AS pos,
                  count(*) OVER (PARTITION BY genre_name) AS n FROM rated)""") + """
SELECT genre_name, any_value(n) AS ratings, any_value(rating) FILTER (WHERE pos = CAST(ceil(n / 2) AS BIGINT))
       AS approx_median
FROM ranked GROUP BY genre_name"""

RATING_SCALE_CHECK_SQL = """
SELECT CAST(year(DATE '1970-01-01' + CAST(rated_at // 86400 AS INTEGER)) AS INTEGER) AS year, count(*) AS ratings,
       count(*) FILTER (WHERE DATE '1970-01-01' + CAST(rated_at // 86400 AS INTEGER) < DATE '2003-02-18'
                        AND rating <> floor(rating)) AS half_stars_early,
       count(*) FILTER (WHERE rating < 0.5 OR rating > 5.0) AS out_of_range,
       count(*) FILTER (WHERE rating * 2 <> floor(rating * 2)) AS off_grid
FROM user_ratings GROUP BY 1"""

RERATING_CHANGES_SQL = """
WITH ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at, rating) AS first_pos,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) AS last_pos,
         count(*) OVER (PARTITION BY user_id, movie_id) AS versions
  FROM user_ratings WHERE movie_id IS NOT NULL),
pairs AS (
  SELECT user_id, movie_id, any_value(versions) AS versions, count(DISTINCT rating) AS n_values,
         any_value(rating) FILTER (WHERE first_pos = 1) AS first_rating,
         any_value(rating) FILTER (WHERE last_pos = 1) AS latest_rating,
         any_value(rated_at) FILTER (WHERE first_pos = 1) AS first_rated_at,
         any_value(rated_at) FILTER (WHERE last_pos = 1) AS latest_rated_at
  FROM ordered GROUP BY user_id, movie_id)
SELECT user_id, movie_id, versions, first_rating, latest_rating, latest_rating - first_rating AS change,
       first_rated_at, latest_rated_at
FROM pairs WHERE n_values > 1"""

PLOT_NEIGHBOURS_UNRATED_SQL = _with(TITLES_CTE, RESPONSES_CTE, ENRICHED_CTE, r"""
plot_words AS (
  SELECT movie_id, lower(UNNEST(regexp_extract_all(plot, '[\p{L}\p{Nd}]+'))) AS word FROM movies WHERE plot <> 'N/A'),
counts AS (SELECT movie_id, word, count(*) AS times FROM plot_words GROUP BY ALL),
spread AS (
  SELECT word, ln((SELECT count(DISTINCT movie_id) FROM counts) / count(*)) AS rarity FROM counts GROUP BY word),
weights AS (SELECT movie_id, word, times * rarity AS weight FROM counts JOIN spread USING (word)),
lengths AS (SELECT movie_id, sqrt(sum(weight * weight)) AS length FROM weights GROUP BY movie_id),
pairs AS (
  SELECT a.movie_id, b.movie_id AS similar_movie_id, sum(a.weight * b.weight) AS product
  FROM weights a JOIN weights b USING (word)
  WHERE a.movie_id NOT IN (SELECT movie_id FROM user_ratings WHERE movie_id IS NOT NULL)
    AND b.movie_id IN (SELECT movie_id FROM user_ratings)
  GROUP BY ALL),
alike AS (
  SELECT p.movie_id, similar_movie_id, round(product / (a.length * b.length), 6) AS similarity
  FROM pairs p JOIN lengths a ON a.movie_id = p.movie_id JOIN lengths b ON b.movie_id = similar_movie_id
  WHERE a.length * b.length > 0),
ranked AS (
  SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id) AS rank,
         similar_movie_id, similarity
  FROM alike WHERE similarity > 0)""") + "SELECT * FROM ranked WHERE rank <= 10"

RATING_SESSIONS_SQL = _with("""
gaps AS (
  SELECT *, CASE WHEN rated_at - lag(rated_at) OVER by_user <= 1800 THEN 0 ELSE 1 END AS opens
  FROM user_ratings WINDOW by_user AS (PARTITION BY user_id ORDER BY rated_at)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY rated_at RANGE UNBOUNDED PRECEDING) AS session FROM gaps)""") + """
SELECT user_id, make_timestamp(min(rated_at) * 1000000) AS started_at, make_timestamp(max(rated_at) * 1000000) AS ended_at,
       count(*) AS ratings, count(DISTINCT movie_id) AS movies, avg(rating) AS avg_rating
FROM numbered GROUP BY user_id, session"""

RATING_COHORT_RETENTION_SQL = _with("""
months AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', make_timestamp(rated_at * 1000000)) AS DATE) AS month FROM user_ratings),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM months GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY cohort_month)""") + """
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS active_users,
       any_value(cohort_users) AS cohort_users, count(*) / any_value(cohort_users) AS retention
FROM months JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month"""

ARRIVAL_LATENESS_SQL = _with("""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, row_no ORDER BY arrived_at, rated_at, user_id) AS rn
  FROM rating_deliveries),
late AS (
  SELECT user_id, CAST(make_timestamp(rated_at * 1000000) AS DATE) AS day, arrived_at - rated_at AS seconds
  FROM ranked WHERE rn = 1),
scopes AS (
  SELECT 'day' AS scope, day, NULL::BIGINT AS user_id, seconds FROM late
  UNION ALL SELECT 'user', NULL, user_id, seconds FROM late)""") + """
SELECT scope, day, user_id, count(*) AS ratings, avg(seconds) AS avg_seconds,
       quantile_disc(seconds, 0.5) AS median_seconds, quantile_disc(seconds, 0.99) AS p99_seconds,
       max(seconds) AS max_seconds, count(*) FILTER (WHERE seconds < 0) AS clock_ahead
FROM scopes GROUP BY scope, day, user_id"""

_FACTS = "{" + ", ".join(f"'{c}': {c}" for c in ("imdb_id", "director", "plot", "box_office", "runtime", "imdb_rating")) + "}"

HISTORY_CTES = (RESPONSES_CTE, f"""
moments AS (
  SELECT *, row_number() OVER (PARTITION BY req_title, req_year, fetched_at ORDER BY body DESC) AS at_once
  FROM classified WHERE outcome = 'hit'),
stated AS (SELECT req_title, req_year, fetched_at, {_fields("obody")} FROM moments WHERE at_once = 1),
turns AS (
  SELECT *, CASE WHEN row_number() OVER by_key > 1 AND {_FACTS} IS NOT DISTINCT FROM lag({_FACTS}) OVER by_key
                 THEN 0 ELSE 1 END AS opens
  FROM stated WINDOW by_key AS (PARTITION BY req_title, req_year ORDER BY fetched_at)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY req_title, req_year ORDER BY fetched_at) AS version FROM turns),
versions AS (
  SELECT req_title, req_year, version, min(fetched_at) AS valid_from, any_value(imdb_id) AS imdb_id,
         any_value(director) AS director, any_value(plot) AS plot, any_value(box_office) AS box_office,
         any_value(runtime) AS runtime, any_value(imdb_rating) AS imdb_rating, count(*) AS hits
  FROM numbered GROUP BY req_title, req_year, version),
history AS (
  SELECT req_title, req_year, valid_from,
         lead(valid_from) OVER (PARTITION BY req_title, req_year ORDER BY version) AS valid_to,
         imdb_id, director, plot, box_office, runtime, imdb_rating, hits
  FROM versions)""")

ENRICHMENT_HISTORY_SQL = _with(*HISTORY_CTES) + "SELECT * FROM history"

RATINGS_AS_KNOWN_THEN_SQL = _with(TITLES_CTE, *HISTORY_CTES, """
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, row_no ORDER BY arrived_at DESC, rated_at DESC, rating DESC,
                                 user_id DESC, movie_id DESC NULLS LAST) AS rn
    FROM rating_deliveries) WHERE rn = 1),
known AS (
  SELECT batch_id, row_no, movie_id, rating, rated_at FROM newest
  UNION ALL SELECT NULL, NULL, movie_id, rating, rated_at FROM user_ratings),
earlier AS (
  SELECT batch_id, row_no, count(*) OVER before AS ratings, avg(rating) OVER before AS mean
  FROM known WHERE movie_id IS NOT NULL
  WINDOW before AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
facts AS (
  SELECT t.movie_id, h.director, h.imdb_rating, h.valid_from, h.valid_to
  FROM titles t JOIN history h ON t.clean_title = h.req_title AND t.release_year IS NOT DISTINCT FROM h.req_year)""") + """
SELECT n.batch_id, n.row_no, n.user_id, n.movie_id, n.rating, n.rated_at, f.director, f.imdb_rating,
       f.valid_from AS facts_from, coalesce(e.ratings, 0) AS earlier_ratings, e.mean AS earlier_avg
FROM newest n LEFT JOIN earlier e USING (batch_id, row_no)
LEFT JOIN facts f ON n.movie_id = f.movie_id AND epoch(f.valid_from) <= n.rated_at
  AND (f.valid_to IS NULL OR epoch(f.valid_to) > n.rated_at)"""

MOVIE_REPUTATION_CHANGES_SQL = _with("""
moments AS (
  SELECT movie_id, rated_at, count(*) AS n, sum(rating) AS stars
  FROM user_ratings WHERE movie_id IS NOT NULL GROUP BY ALL),
sides AS (
  SELECT movie_id, rated_at, sum(n) OVER movie - sum(n) OVER since AS b, sum(n) OVER since AS s,
         sum(stars) OVER movie - sum(stars) OVER since AS before_stars, sum(stars) OVER since AS since_stars
  FROM moments WINDOW movie AS (PARTITION BY movie_id),
                      since AS (PARTITION BY movie_id ORDER BY rated_at DESC)),
splits AS (
  SELECT *, before_stars / b AS avg_before, since_stars / s AS avg_since,
         round(b * s / (b + s) * (since_stars / s - before_stars / b) ** 2, 6) AS strength
  FROM sides WHERE b >= 20 AND s >= 20)""") + """
SELECT movie_id, make_timestamp(rated_at * 1000000) AS changed_at, CAST(b AS BIGINT) AS ratings_before,
       CAST(s AS BIGINT) AS ratings_since, avg_before, avg_since, strength
FROM splits WHERE strength > 0
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY strength DESC, rated_at) = 1"""

_IN_ORDER = "regexp_replace({}, '(?is)^(.*), (the|an?)$', '\\2 \\1')"

LOOKUP_SECOND_TITLES_SQL = f"""
WITH pending AS ({LOOKUP_RESUME_PENDING_SQL}),
parts AS (
  SELECT req_title, req_year, regexp_matches(req_title, '\\([^(]*\\)$') AS bracketed,
         regexp_extract(req_title, '(?s)^(.*)\\([^(]*\\)$', 1) AS main, regexp_extract(req_title, '\\(([^(]*)\\)$', 1) AS other
  FROM pending),
titles AS (
  SELECT req_title, req_year, CASE WHEN bracketed THEN main ELSE req_title END AS part FROM parts
  UNION ALL SELECT req_title, req_year, other FROM parts WHERE regexp_matches(other, '\\p{{L}}'))
SELECT DISTINCT req_title, req_year, {_IN_ORDER.format(_strip("part"))} AS second_title
FROM titles WHERE second_title <> '' AND second_title <> req_title"""

BOX_OFFICE_BY_GENRE_SQL = _with(TITLES_CTE, RESPONSES_CTE, ENRICHED_CTE, GENRES_CTE, f"""
facts AS (
  SELECT movie_id,
         TRY_CAST(replace(regexp_extract({_strip("box_office")}, '^\\$([0-9]+|[0-9]{{1,3}}(,[0-9]{{3}})+)$', 1), ',', '') AS BIGINT)
           AS earned,
         TRY_CAST(regexp_extract({_strip("runtime")}, '^([0-9]+) min$', 1) AS BIGINT) AS minutes
  FROM movies)""") + """
SELECT genre_name, count(*) AS movies, count(earned) AS with_box_office, CAST(sum(earned) AS BIGINT) AS total_box_office,
       CAST(median(earned) AS DOUBLE) AS median_box_office, avg(minutes) AS avg_runtime
FROM pairs LEFT JOIN facts USING (movie_id) GROUP BY genre_name"""

LOOKUP_SPELLING_CANDIDATES_SQL = f"""
WITH pending AS ({LOOKUP_RESUME_PENDING_SQL}),
found AS ({RESPONSE_CACHE_LATEST_SQL}),
missed AS (
  SELECT req_title, req_year FROM pending p WHERE EXISTS (
    FROM ({_with(RESPONSES_CTE)} SELECT * FROM classified WHERE outcome = 'miss') m
    WHERE m.req_title = p.req_title AND m.req_year IS NOT DISTINCT FROM p.req_year)),
compared AS (
  SELECT m.req_title, m.req_year, f.req_title AS found_title, f.req_year AS found_year,
         CAST(levenshtein(lower(m.req_title), lower(f.req_title)) AS INTEGER) AS typos
  FROM missed m JOIN found f ON abs(m.req_year - f.req_year) <= 1 OR (m.req_year IS NULL AND f.req_year IS NULL))
SELECT * FROM compared WHERE typos <= least(2, length(lower(req_title)) // 5)"""

LOCKSTEP_RATER_GROUPS_SQL = """
WITH RECURSIVE rated AS (SELECT DISTINCT user_id, movie_id, rating, rated_at FROM user_ratings WHERE movie_id IS NOT NULL),
pairs AS (
  SELECT a.user_id AS a, b.user_id AS b
  FROM rated a JOIN rated b ON a.movie_id = b.movie_id AND a.rating = b.rating AND a.user_id <> b.user_id
    AND abs(a.rated_at - b.rated_at) <= 604800
  GROUP BY ALL HAVING count(DISTINCT a.movie_id) >= 3),
reached AS (SELECT a, a AS b FROM pairs UNION SELECT r.a, p.b FROM reached r JOIN pairs p ON p.a = r.b),
groups AS (SELECT a AS user_id, min(b) AS group_id, count(*) AS group_users FROM reached GROUP BY a)
SELECT user_id, group_id, (SELECT count(*) FROM pairs WHERE a = user_id) AS partners, group_users FROM groups"""

WEEKLY_MOVIE_CHARTS_SQL = """
WITH counts AS (
  SELECT CAST(date_trunc('week', make_timestamp(rated_at * 1000000)) AS DATE) AS week_start, movie_id,
         count(DISTINCT user_id) AS users
  FROM user_ratings SEMI JOIN catalog_movies USING (movie_id) GROUP BY ALL),
charts AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY users DESC, movie_id) AS INTEGER) AS rank
  FROM counts QUALIFY rank <= 10)
SELECT c.week_start, c.rank, c.movie_id, c.users, any_value(e.rank) FILTER (e.week_start = c.week_start - 7) AS previous_rank,
       min(e.rank) AS best_rank, count(*) AS weeks_on_chart
FROM charts c JOIN charts e ON c.movie_id = e.movie_id AND e.week_start <= c.week_start GROUP BY ALL"""
