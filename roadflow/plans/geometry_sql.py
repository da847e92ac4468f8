"""The geometry queries that need neither polyline decoding nor geodesics, as DuckDB SQL."""

from roadflow.plans.shared_sql import parse_integer_sql, build_query

_VARIANTS_CTE = f"""
    candidates AS (
        SELECT {parse_integer_sql("id")} AS link_id, borough, encoded_poly_line, count(*) AS n_rows,
               (len(string_split(encoded_poly_line, chr(92))) - 1)::INTEGER AS n_backslashes
        FROM link_shapes WHERE link_id IS NOT NULL AND borough <> '' AND encoded_poly_line <> '' GROUP BY ALL
    ),
    variants AS (
        SELECT *, count(*) OVER (PARTITION BY link_id) AS n_variants,
               row_number() OVER (PARTITION BY link_id ORDER BY n_backslashes, encoded_poly_line, borough) = 1
                   AS chosen
        FROM candidates
    )
"""

GEOMETRY_VARIANTS = build_query(_VARIANTS_CTE, select="SELECT * FROM variants")

LINK_CENTROIDS = """
    SELECT link_id, borough, len(points)::INTEGER AS n_points,
           list_avg([vertex.latitude FOR vertex IN points]) AS lat,
           list_avg([vertex.longitude FOR vertex IN points]) AS lon
    FROM road_links
"""

BOROUGH_CENTROIDS = """
    SELECT borough, (row_number() OVER (ORDER BY borough))::INTEGER AS menu_order,
           count(DISTINCT link_id) AS n_links, count(vertex) AS n_points,
           avg(vertex.latitude) AS lat, avg(vertex.longitude) AS lon
    FROM road_links LEFT JOIN (SELECT link_id, unnest(points) AS vertex FROM road_links) USING (link_id)
    GROUP BY borough
"""

CONNECTED_CORRIDORS = build_query(
    """
    ends AS (
        SELECT link_id, round(vertex.latitude, 5) AS latitude, round(vertex.longitude, 5) AS longitude
        FROM (SELECT link_id, unnest([points[1], points[-1]]) AS vertex FROM road_links)
    ),
    reachable AS (
        SELECT link_id, link_id AS other FROM road_links
        UNION
        SELECT reachable.link_id, far.link_id
        FROM reachable JOIN ends near ON near.link_id = other JOIN ends far USING (latitude, longitude)
    )
    """,
    select="""
    SELECT reachable.link_id, min(other) AS corridor_id, count(*) AS n_links, sum(distance) AS corridor_miles
    FROM reachable JOIN road_links ON road_links.link_id = other GROUP BY 1
    """,
)
