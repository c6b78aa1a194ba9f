-- Visitor session id and external id of every distinct page hit.
WITH __HITS__
SELECT hit_id, session_id, external_id, id_source, coalesce(c_vsid, '') = '' AS new_visitor FROM enriched
