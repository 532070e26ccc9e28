SELECT dt, record.main.temp AS temp, record.main.humidity AS humidity, record.wind.speed AS speed
FROM bronze_weather AS record
