"""The typed ad log: 85 flat columns in a fixed order.

Names, order and types must equal those of the landed text log, where field k
of a line fills column k. Only three types occur: string, int and double.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 ad-log columns in field order, as "name type" pairs.
AD_LOG_DDL = """
sessionid string, advertisersid int, adorderid int, adcreativeid int,
adplatformproviderid int, sdkversion string, adplatformkey string, putinmodeltype int,
requestmode int, adprice double, adppprice double, requestdate string, ip string,
appid string, appname string, uuid string, device string, client int, osversion string,
density string, pw int, ph int, long string, lat string, provincename string,
cityname string, ispid int, ispname string, networkmannerid int, networkmannername string,
iseffective int, isbilling int, adspacetype int, adspacetypename string, devicetype int,
processnode int, apptype int, district string, paymode int, isbid int, bidprice double,
winprice double, iswin int, cur string, rate double, cnywinprice double, imei string,
mac string, idfa string, openudid string, androidid string, rtbprovince string,
rtbcity string, rtbdistrict string, rtbstreet string, storeurl string, realip string,
isqualityapp int, bidfloor double, aw int, ah int, imeimd5 string, macmd5 string,
idfamd5 string, openudidmd5 string, androididmd5 string, imeisha1 string, macsha1 string,
idfasha1 string, openudidsha1 string, androididsha1 string, uuidunknow string,
userid string, iptype int, initbidprice double, adpayment double, agentrate double,
lomarkrate double, adxrate double, title string, keywords string, tagid string,
callbackdate string, channelid string, mediatype int
"""

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}

AD_LOG_COLUMNS: list[tuple[str, str]] = [
    tuple(part.split()) for part in " ".join(AD_LOG_DDL.split()).split(", ")
]

AD_LOG_NAMES: list[str] = [name for name, _ in AD_LOG_COLUMNS]

AD_LOG_SCHEMA = T.StructType(
    [T.StructField(name, _TYPES[kind], True) for name, kind in AD_LOG_COLUMNS]
)

# Position 22 holds the longitude. The second stored layout names it
# "longitude"; reports always read it as "long".
LONGITUDE_POSITION = 22
LONGITUDE_ALT_NAME = "longitude"

N_FIELDS = len(AD_LOG_COLUMNS)


def layout_names(longitude_name: str = "long") -> list[str]:
    """Column names of a stored layout, with position 22 under the given name."""
    names = list(AD_LOG_NAMES)
    names[LONGITUDE_POSITION] = longitude_name
    return names


def position(name: str) -> int:
    """Field position (from 0) of a column in the text log."""
    return AD_LOG_NAMES.index(name)
