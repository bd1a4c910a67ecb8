-- direct_clean: final select over the direct build views.
-- views: direct
SELECT * FROM direct_clean
