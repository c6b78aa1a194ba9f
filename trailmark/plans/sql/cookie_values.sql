-- Visitor, Meta and analytics cookie values of every distinct page hit.
WITH __HITS__
SELECT hit_id, c_vsid AS vsid, c_veid AS veid, c_fbp AS fbp, c_fbc AS fbc, c_ga AS ga,
       CAST(coalesce(c_names, 0) AS INTEGER) AS n_names
FROM enriched
