-- Bot flag and reason of every conversion request by ordered user-agent rules.
WITH r AS (
  SELECT request_id, CASE
    WHEN user_agent IS NULL OR length(user_agent) < 10 THEN 'Missing or short user-agent'
    WHEN regexp_matches(user_agent, '(?i)googlebot|google-inspectiontool') THEN 'Googlebot'
    WHEN regexp_matches(user_agent, '(?i)bingbot|msnbot') THEN 'Bingbot'
    WHEN regexp_matches(user_agent, '(?i)facebookexternalhit|facebot') THEN 'Facebook crawler'
    WHEN regexp_matches(user_agent, '(?i)twitterbot') THEN 'Twitter crawler'
    WHEN regexp_matches(user_agent, '(?i)linkedinbot') THEN 'LinkedIn crawler'
    WHEN regexp_matches(user_agent, '(?i)slackbot') THEN 'Slackbot'
    WHEN regexp_matches(user_agent, '(?i)whatsapp') THEN 'WhatsApp preview'
    WHEN regexp_matches(user_agent, '(?i)bot|crawler|spider|scraper|headless') THEN 'Generic bot'
    WHEN regexp_matches(user_agent, '(?i)python-requests|axios|node-fetch|curl|wget|httpie') THEN 'HTTP library'
    WHEN regexp_matches(user_agent, '(?i)phantomjs|selenium|puppeteer|playwright') THEN 'Automation tool'
    ELSE '' END AS bot_reason
  FROM tracker_requests)
SELECT request_id, CASE WHEN bot_reason <> '' THEN 1 ELSE 0 END AS is_bot, bot_reason FROM r
