-- uses: map_pins
SELECT camis, lat, lng, name AS title, cuisine, grade, color FROM map_pins WHERE drawn
