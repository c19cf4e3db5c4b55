-- Every positioned complaint with every mast, with the distance and bearing from the mast.
-- uses: complaint_intake
SELECT inquiry_id, registration_date, m.latitude, m.longitude,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(m.latitude - c.latitude) / 2), 2)
           + cos(c.phi) * cos(m.phi) * pow(sin(radians(m.longitude - c.longitude) / 2), 2)))) AS distance,
       if(m.latitude = c.latitude AND m.longitude = c.longitude, 180,
          (180 + degrees(atan2(
              sin(radians(m.longitude - c.longitude)) * cos(m.phi),
              cos(c.phi) * sin(m.phi) - sin(c.phi) * cos(m.phi) * cos(radians(m.longitude - c.longitude))
          ))) % 360) AS bearing
FROM (SELECT *, radians(latitude) AS phi FROM complaint_intake WHERE verdict = 'ok') c,
     (SELECT DISTINCT latitude, longitude, radians(latitude) AS phi FROM cells
      WHERE isfinite(latitude) AND isfinite(longitude)) m
