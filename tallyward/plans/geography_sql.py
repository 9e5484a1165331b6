"""DuckDB reference queries for boundary measurements and the precinct adjacency graph."""

from tallyward.plans.common_sql import BORDERS, SEGMENTS

BOUNDARY_MEASURES = f"""
with {SEGMENTS},
triangles as (
    select *, ((a[1] - origin[1]) * (b[2] - origin[2]) - (b[1] - origin[1]) * (a[2] - origin[2])) / 2
               as signed_area
    from segments),
weighted as (
    select *, signed_area * if(ring_no = 1, 1, -1)
              * sign(sum(signed_area) over (partition by id, polygon_no, ring_no)) as weight
    from triangles),
measured as (
    select id, max(polygon_no)::int as polygon_count,
           (count(distinct (polygon_no, ring_no)) - max(polygon_no))::int as hole_count,
           (count(distinct (polygon_no, ring_no)) + count(*))::int as point_count,
           sum(weight) as area, sum(list_distance(a, b)) as perimeter,
           if(area > 0, sum(weight * (origin[1] + a[1] + b[1]) / 3) / area, null) as centroid_lon,
           if(area > 0, sum(weight * (origin[2] + a[2] + b[2]) / 3) / area, null) as centroid_lat,
           if(area > 0, 4 * pi() * area / perimeter ** 2, null) as compactness,
           min(a[1]) as min_lon, min(a[2]) as min_lat, max(a[1]) as max_lon, max(a[2]) as max_lat
    from weighted group by id)
select precinct_geometry_id, measured.* exclude (id)
from precinct_geometries left join measured on id = precinct_geometry_id"""

PRECINCT_ADJACENCY = f"with {BORDERS} select * from borders"
