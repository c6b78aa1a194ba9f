-- Disposition, raw click ids and decoded UTM tags of every distinct page hit.
WITH __HITS__
SELECT hit_id, disposition, fbclid, gclid, msclkid, utm_source, utm_medium, utm_campaign, utm_content, utm_term
FROM enriched
