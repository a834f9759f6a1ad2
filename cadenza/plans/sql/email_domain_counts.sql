SELECT email_domain, COUNT(*) AS customers FROM dc WHERE email IS NOT NULL GROUP BY email_domain
