"""DuckDB reference SQL for the image reports, used to validate the Spark plans."""

_IMAGES_WITH_STATUS = """
SELECT *, CASE WHEN pixels IS NULL THEN 'no_pixels'
               WHEN [height, width, channels] IS DISTINCT FROM [28, 28, 1] THEN 'wrong_shape'
               WHEN len(pixels) <> 784 THEN 'wrong_length'
               WHEN len([p FOR p IN pixels IF isfinite(p) AND p BETWEEN 0 AND 255]) <> 784 THEN 'bad_values'
               WHEN digit BETWEEN 0 AND 9 THEN 'ok'
               ELSE 'bad_label' END AS status
FROM digit_images
"""

VALID_IMAGES = f"FROM ({_IMAGES_WITH_STATUS}) WHERE status IN ('ok', 'bad_label')"

DIGIT_SHAPE_AUDIT = (
    f"SELECT split, status, count(*) AS n FROM ({_IMAGES_WITH_STATUS}) GROUP BY ALL"
)

DIGIT_TENSORS = f"""
SELECT image_id, split, [[(pixels[r * 28 + c + 1] / 255)::FLOAT FOR c IN range(28)] FOR r IN range(28)] AS grid,
       CASE WHEN status = 'ok' THEN [(d = digit)::FLOAT FOR d IN range(10)] END AS target
{VALID_IMAGES}
"""

DIGIT_CROP = f"""
SELECT image_id, 27 AS height, 27 AS width, [pixels[(i // 27 + 1) * 28 + i % 27 + 2] FOR i IN range(729)] AS pixels
{VALID_IMAGES}
"""
